SELECT response_id, status, coalesce(cleaned_text, '') AS cleaned_text
FROM decoded_documents
JOIN answer_texts ON origin = 'document' AND origin_id = response_id
