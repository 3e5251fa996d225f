-- The advice lines of those texts, split into role and advice.
SELECT
    origin, origin_id, request_id, section,
    row_number() OVER (PARTITION BY origin, origin_id, section ORDER BY line_no)::INT AS item_no,
    split_part(line, ':', 1)
        .regexp_replace('^\p{Nd}+\.[\pZ\t]*', '')
        .regexp_replace('^-+[\pZ\t]*', '')
        .regexp_replace('[\pZ\t]+$', '') AS job_role,
    regexp_extract(line, ':[\pZ\t]*(.*)', 1) AS advice
FROM answer_lines
WHERE kind = 'advice'
