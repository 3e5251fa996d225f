SELECT
    origin_id AS response_id, line_no, line, kind, section,
    kind = 'header' AND regexp_matches(line, ':.') AS lost_advice
FROM answer_lines
WHERE origin = 'document'
