SELECT DISTINCT ON (request_id) request_id, origin, origin_id, text AS recommendations
FROM answer_texts
WHERE request_id IS NOT NULL AND text IS NOT NULL
ORDER BY written_at DESC, origin = 'reply' DESC, origin_id DESC
