WITH newest AS (
    SELECT DISTINCT ON (audience) coalesce(group_key, 'all') AS audience, response_id
    FROM recommendation_docs
    JOIN model_requests USING (request_id)
    WHERE response_id IN (SELECT response_id FROM document_advice)
    ORDER BY stored_at DESC, response_id DESC
)
SELECT
    audience AS group_key,
    list_position(['Personnes exposées', 'Entreprises', 'Postes à préserver'], section)
        AS section_order,
    section, response_id,
    list({job_role: job_role, advice: advice} ORDER BY item_no) AS entries
FROM newest
JOIN document_advice USING (response_id)
GROUP BY audience, section, response_id
