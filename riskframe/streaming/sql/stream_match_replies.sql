SELECT
    q.request_id, model_id,
    count(r.reply_id) AS attempts,
    CASE
        WHEN count(text) > 0 THEN 'answered'
        WHEN attempts > 0 THEN 'failed'
        ELSE 'timed_out'
    END AS status,
    first(r.reply_id ORDER BY replied_at, r.reply_id) FILTER (text IS NOT NULL) AS reply_id
FROM (SELECT DISTINCT * FROM model_requests) q
LEFT JOIN decoded_replies r
    ON r.request_id = q.request_id
    AND replied_at BETWEEN requested_at AND requested_at + INTERVAL 10 MINUTES
GROUP BY q.request_id, model_id
