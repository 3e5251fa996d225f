WITH failures AS (
    SELECT batch_id, rule, count(*) AS failed
    FROM (SELECT batch_id, unnest(unmet) AS rule FROM checked_records)
    GROUP BY batch_id, rule
)
SELECT
    batch_id,
    count(*) AS rows_input,
    count(*) FILTER (is_valid) AS rows_curated,
    count(*) FILTER (NOT is_valid) AS rows_quarantine,
    count(*) FILTER (is_valid AND ai_tool_availability = 'Unknown') AS unknown_ai_tool,
    rows_quarantine / rows_input AS quarantine_ratio,
    CASE
        WHEN quarantine_ratio > 0.2 THEN 'critical'
        WHEN quarantine_ratio > 0.1 THEN 'warning'
        ELSE 'ok'
    END AS status,
    (SELECT first(rule ORDER BY failed DESC, rule) FROM failures f WHERE f.batch_id = c.batch_id)
        AS worst_rule
FROM checked_records c
GROUP BY batch_id
