SELECT
    batch_id,
    count(*) AS row_count,
    avg(automation_risk_pct) AS mean_risk,
    avg(role_risk) AS expected_risk,
    row_count >= 30 AND round(abs(mean_risk - expected_risk), 6) > 5 AS drifted
FROM (
    SELECT *, avg(automation_risk_pct) OVER (PARTITION BY job_role) AS role_risk
    FROM curated_records
)
GROUP BY batch_id
