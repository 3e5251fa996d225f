SELECT
    reply_id, request_id, outcome, text AS recommendations, stop_reason, input_tokens,
    output_tokens
FROM decoded_replies
