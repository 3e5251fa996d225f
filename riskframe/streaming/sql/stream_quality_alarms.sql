SELECT
    received_at::DATE - days_back::INT AS window_start,
    count(*) AS rows_input,
    count(*) FILTER (NOT is_valid) AS rows_quarantine,
    rows_quarantine / rows_input AS quarantine_ratio,
    CASE
        WHEN quarantine_ratio > 0.2 THEN 'critical'
        WHEN quarantine_ratio > 0.1 THEN 'warning'
        ELSE 'ok'
    END AS status
FROM (SELECT received_at, is_valid, unnest(range(7)) AS days_back FROM checked_records)
GROUP BY window_start
