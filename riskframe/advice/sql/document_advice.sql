SELECT origin_id AS response_id, * EXCLUDE (origin, origin_id)
FROM answer_advice
WHERE origin = 'document'
