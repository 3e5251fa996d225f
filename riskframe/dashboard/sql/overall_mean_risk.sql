SELECT
    count(*) AS row_count,
    avg(automation_risk_pct) AS mean_risk,
    printf('%.1f%%', round_even(mean_risk * 10, 0) / 10) AS label
FROM curated_records
