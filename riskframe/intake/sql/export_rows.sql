-- The data lines of all data files; "numbers" holds the percentages, then the enriched values.
SELECT
    folder,
    nullif(fields[list_position(header, 'job_role')], '') AS job_role,
    nullif(fields[list_position(header, 'industry')], '') AS industry,
    nullif(fields[list_position(header, 'education_level')], '') AS education_level,
    CASE
        WHEN 'domain' IN header THEN nullif(fields[list_position(header, 'domain')], '')
        ELSE industry
    END AS domain,
    [
        try_cast(regexp_extract(
            fields[list_position(header, name)],
            '^\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*$', 1
        ) AS DOUBLE)
        FOR name IN percent_names || enriched_names
    ] AS numbers
FROM file_lines
JOIN export_headers USING (object_key)
WHERE kind = 'export' AND is_data AND line_no > 1
