SELECT
    domain, industry,
    count(*) AS jobs,
    sum(avg_salary_usd)::BIGINT AS salary_total,
    sum(avg_salary_usd * automation_risk_pct / 100) AS exposed_salary,
    count(*) FILTER (risk_level = 'High') AS high_jobs,
    coalesce(sum(training_hours_needed) FILTER (risk_level = 'High'), 0)::BIGINT
        AS high_training_hours
FROM current_assessments
GROUP BY domain, industry
