SELECT origin_id AS reply_id, section, item_no, request_id, job_role, advice
FROM answer_advice
WHERE origin = 'reply'
