-- The non-blank lines of all uploads and exports as lists of fields. Line 1 is the header.
WITH bodies AS (
    SELECT 'upload' AS kind, object_key, body FROM raw_uploads
    UNION ALL
    SELECT 'export', object_key, body FROM export_files
),
split AS (
    SELECT kind, object_key, [
        line FOR line IN regexp_split_to_array(regexp_replace(body, '^\x{feff}', ''), '\r?\n')
        IF trim(line, ' ') <> ''
    ] AS lines
    FROM bodies
)
SELECT kind, object_key, line_no, [
    CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\"?)*"|[^,]*),', 1)
] AS fields
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
