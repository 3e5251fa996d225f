WITH per_request AS (
    SELECT
        q.request_id, model_id, requested_at,
        count(reply_id) AS replies,
        count(*) FILTER (outcome <> 'usable') AS failed,
        count(*) FILTER (outcome = 'usable' AND stop_reason = 'max_tokens') AS cut_off,
        coalesce(sum(input_tokens), 0) AS tokens_in,
        coalesce(sum(output_tokens), 0) AS tokens_out,
        min(replied_at) FILTER (outcome = 'usable') AS answered_at
    FROM (SELECT DISTINCT * FROM model_requests) q
    LEFT JOIN decoded_replies r ON r.request_id = q.request_id
    GROUP BY ALL
)
SELECT
    model_id,
    date_trunc('month', requested_at)::DATE AS month_start,
    count(*) AS requests,
    count(answered_at) AS answered,
    sum(replies)::BIGINT AS replies,
    sum(failed)::BIGINT AS failed_replies,
    sum(cut_off)::BIGINT AS cut_off_replies,
    sum(tokens_in)::BIGINT AS input_tokens,
    sum(tokens_out)::BIGINT AS output_tokens,
    avg((epoch_us(answered_at) - epoch_us(requested_at)) / 1e6) AS mean_wait_seconds
FROM per_request
GROUP BY ALL
