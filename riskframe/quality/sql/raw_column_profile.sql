WITH input_columns AS (
    SELECT
        column_name,
        column_name NOT IN ('job_role', 'industry', 'education_level', 'ai_tool_availability')
            AS is_measure
    FROM (DESCRIBE job_records)
    WHERE column_type = 'VARCHAR' AND column_name <> 'notes'
)
SELECT
    column_name,
    count(record_id) FILTER (text IS NULL) AS null_rows,
    count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
    count(DISTINCT text) AS distinct_values,
    CASE WHEN is_measure THEN count(*) FILTER (trim(text, ' ') <> '' AND number IS NULL) END
        AS malformed_rows,
    CASE WHEN is_measure THEN count(*) FILTER (NOT isfinite(number)) END AS non_finite_rows,
    min(number) FILTER (is_measure AND isfinite(number)) AS min_value,
    max(number) FILTER (is_measure AND isfinite(number)) AS max_value
FROM input_columns
LEFT JOIN raw_cells USING (column_name)
GROUP BY column_name, is_measure
