SELECT
    job_role,
    count(*) AS pairs,
    avg(ai_dependency_current) AS mean_current,
    avg(ai_dependency_future) AS mean_future,
    avg(automation_risk_pct) AS mean_risk,
    count(*) FILTER (ai_dependency_future > ai_dependency_current) / count(*) AS rising_share
FROM curated_records
WHERE isfinite(ai_dependency_current) AND isfinite(ai_dependency_future)
GROUP BY job_role
