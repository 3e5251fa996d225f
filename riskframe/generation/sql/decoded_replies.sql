-- Each reply once, with the fields of its JSON body.
WITH parsed AS (
    SELECT DISTINCT
        reply_id, request_id, replied_at, status_code,
        CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS doc
    FROM model_replies
)
SELECT
    reply_id, request_id, replied_at,
    CASE WHEN json_type(doc, '$.content[0].text') = 'VARCHAR' THEN doc ->> '$.content[0].text' END
        AS text,
    CASE
        WHEN status_code IS DISTINCT FROM 200 THEN 'error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN text IS NULL THEN 'no_text'
        ELSE 'usable'
    END AS outcome,
    CASE WHEN json_type(doc, '$.stop_reason') = 'VARCHAR' THEN doc ->> '$.stop_reason' END
        AS stop_reason,
    CASE WHEN json_type(doc, '$.usage.input_tokens') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.usage.input_tokens' AS BIGINT) END AS input_tokens,
    CASE WHEN json_type(doc, '$.usage.output_tokens') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.usage.output_tokens' AS BIGINT) END AS output_tokens
FROM parsed
