SELECT
    from_role, to_role,
    count(DISTINCT response_id) AS documents,
    documents / sum(documents) OVER (PARTITION BY from_role) AS share
FROM (
    SELECT
        response_id,
        lower(job_role) AS from_role,
        regexp_extract(lower(advice), 'reconversion conseillée *:(.*)', 1)
            .regexp_replace('\.$', '')
            .regexp_replace('^[\pZ\t]+|[\pZ\t]+$', '', 'g') AS to_role
    FROM document_advice
    WHERE section = 'Personnes exposées'
)
WHERE from_role <> '' AND to_role <> ''
GROUP BY from_role, to_role
