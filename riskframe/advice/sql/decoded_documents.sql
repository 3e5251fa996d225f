SELECT
    response_id, request_id, stored_at,
    CASE WHEN json_type(doc, '$.recommendations') = 'VARCHAR' THEN doc ->> '$.recommendations' END
        AS text,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN text IS NULL THEN 'no_text'
        ELSE 'ok'
    END AS status
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM recommendation_docs)
