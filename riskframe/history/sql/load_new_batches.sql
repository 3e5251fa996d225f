SELECT
    received_at::DATE AS received_day,
    domain,
    count(risk) AS rows_curated,
    count(*) - count(risk) AS rows_quarantine,
    avg(risk) AS mean_risk
FROM (
    SELECT received_at, domain, automation_risk_pct AS risk FROM curated_records
    UNION ALL
    SELECT received_at, domain, NULL FROM checked_records WHERE NOT is_valid
)
GROUP BY ALL
