SELECT DISTINCT
    record_id, job_role, automation_risk_pct,
    rank() OVER (ORDER BY automation_risk_pct DESC) AS overall_rank,
    cume_dist() OVER (ORDER BY automation_risk_pct) AS overall_share,
    cume_dist() OVER (PARTITION BY job_role ORDER BY automation_risk_pct) AS role_share
FROM curated_records
