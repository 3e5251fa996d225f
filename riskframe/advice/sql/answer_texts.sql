-- The texts of documents and replies alike, as written and as cleaned.
SELECT *, regexp_replace(
    regexp_replace(
        text.replace('#', '').replace('**', '').replace('|', '').replace('---', ''),
        '\n{3,}', chr(10) || chr(10), 'g'
    ),
    '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
) AS cleaned_text
FROM (
    SELECT 'document' AS origin, response_id AS origin_id, request_id, stored_at AS written_at, text
    FROM decoded_documents
    UNION ALL
    SELECT 'reply', reply_id, request_id, replied_at, text
    FROM decoded_replies
)
