SELECT
    domain, risk_level,
    count(*) AS row_count,
    count(DISTINCT job_role) AS role_count,
    avg(automation_risk_pct) AS mean_risk,
    avg(automation_exposure_pct) AS mean_exposure,
    sum(avg_salary_usd)::BIGINT AS salary_total
FROM curated_records
GROUP BY domain, risk_level
