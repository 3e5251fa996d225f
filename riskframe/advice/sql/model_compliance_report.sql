SELECT
    model_id, breach,
    count(*) AS documents,
    count(*) FILTER (breached) AS breaching,
    breaching / documents AS breach_share
FROM (
    SELECT
        model_id,
        unnest([
            'no_advice', 'overfull_sections', 'long_lines', 'repeated_roles', 'unknown_roles',
            'markup', 'any'
        ]) AS breach,
        unnest([
            advice_lines = 0, overfull_sections > 0, long_lines > 0, repeated_roles > 0,
            unknown_roles > 0, has_markup, NOT compliant
        ]) AS breached
    FROM audit_advice_rules
    JOIN recommendation_docs USING (response_id)
    JOIN (SELECT DISTINCT request_id, model_id FROM model_requests) USING (request_id)
)
GROUP BY model_id, breach
