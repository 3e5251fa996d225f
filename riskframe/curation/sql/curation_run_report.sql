SELECT
    count(*) AS rows_input,
    count(*) FILTER (is_valid) AS rows_curated,
    count(*) FILTER (NOT is_valid) AS rows_quarantine,
    count(*) FILTER (undecided) AS rows_undecided,
    count(*) FILTER (is_valid AND ai_tool_availability = 'Unknown') AS unknown_ai_tool,
    rows_quarantine / nullif(rows_input, 0) AS quarantine_ratio,
    CASE
        WHEN quarantine_ratio > 0.2 THEN 'critical'
        WHEN quarantine_ratio > 0.1 THEN 'warning'
        WHEN rows_input > 0 THEN 'ok'
    END AS status
FROM checked_records
