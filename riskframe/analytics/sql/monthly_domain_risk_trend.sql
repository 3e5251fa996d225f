SELECT
    domain, month_start,
    count(*) AS row_count,
    avg(automation_risk_pct) AS mean_risk,
    count(*) FILTER (risk_level = 'High') / count(*) AS high_share,
    any_value(trailing_risk) AS trailing_mean_risk
FROM (
    SELECT
        *,
        date_trunc('month', coalesce(assessed_at, received_at))::DATE AS month_start,
        avg(automation_risk_pct) OVER (
            PARTITION BY domain ORDER BY month_start RANGE INTERVAL 2 MONTHS PRECEDING
        ) AS trailing_risk
    FROM curated_records
)
GROUP BY domain, month_start
