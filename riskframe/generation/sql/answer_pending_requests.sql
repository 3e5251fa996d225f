-- With the answers of the stand-in model.
SELECT
    request_id, model_id,
    min(request_id) OVER (PARTITION BY model_id, prompt) AS sent_as,
    array_to_string(['1. Personnes exposées'] || [
        split_part(line[11:], ' ; ', 1) || ' : à revoir'
        FOR line IN string_split(prompt, chr(10)) IF starts_with(line, 'job_role: ')
    ], chr(10)) AS recommendations
FROM (SELECT DISTINCT * FROM model_requests) q
WHERE prompt <> '' AND NOT EXISTS (
    SELECT 1 FROM answer_texts a
    WHERE a.request_id = q.request_id AND (a.origin = 'document' OR a.text IS NOT NULL)
)
