SELECT
    moment::DATE AS assessed_day,
    domain,
    count(*) FILTER (on_time) AS on_time_rows,
    count(*) FILTER (NOT on_time) AS late_rows,
    avg(automation_risk_pct) FILTER (on_time) AS mean_risk,
    count(*) FILTER (on_time AND risk_level = 'High') AS high_rows
FROM (
    SELECT DISTINCT
        *,
        coalesce(assessed_at, received_at) AS moment,
        received_at <= moment + INTERVAL 7 DAYS AS on_time
    FROM curated_records
)
GROUP BY ALL
