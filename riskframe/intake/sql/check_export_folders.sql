WITH folders AS (
    SELECT
        folder,
        count(*) FILTER (is_data) AS data_files,
        bool_and('domain' IN header) FILTER (is_data) AS has_domain,
        bool_and(list_has_all(header, enriched_names)) FILTER (is_data) AS enriched_views
    FROM export_headers
    GROUP BY folder
),
counts AS (
    SELECT folder, count(*) AS lines, count(*) FILTER (list_count(numbers[1:7]) < 7) AS bad_lines
    FROM export_rows
    GROUP BY folder
)
SELECT
    folder, data_files,
    coalesce(lines, 0) AS data_rows,
    coalesce(bad_lines, 0) AS bad_rows,
    CASE WHEN data_files = 0 THEN 'no_data' WHEN bad_rows > 0 THEN 'invalid' ELSE 'ok' END
        AS status,
    coalesce(has_domain, false) AS has_domain,
    coalesce(enriched_views, false) AS enriched_views
FROM folders
LEFT JOIN counts USING (folder)
