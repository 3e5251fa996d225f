SELECT
    object_key,
    CASE
        WHEN len(header) = 0 THEN 'empty'
        WHEN list_sort([n FOR n IN header IF n IN expected]) <> list_sort(expected) THEN 'refused'
        WHEN header = expected THEN 'standard'
        ELSE 'rearranged'
    END AS status,
    coalesce(array_to_string([n FOR n IN list_sort(expected) IF n NOT IN header], ','), '')
        AS missing_columns,
    len([n FOR n IN header IF n NOT IN expected])::INT AS unknown_columns,
    (
        SELECT count(*) FROM file_lines l
        WHERE l.kind = 'upload' AND l.object_key = h.object_key AND l.line_no > 1
    ) AS data_lines
FROM upload_headers h
