SELECT
    job_role,
    count(*) AS jobs,
    count(*) FILTER (risk_level = 'High') AS high_jobs,
    avg(automation_risk_pct) AS mean_risk
FROM current_assessments
GROUP BY job_role
