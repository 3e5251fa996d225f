SELECT response_id, section, item_no, job_role, advice
FROM document_advice
