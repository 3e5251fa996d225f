SELECT
    domain,
    CASE
        WHEN NOT is_valid THEN 'Quarantine'
        WHEN automation_risk_score <= 0.3 THEN 'Low'
        WHEN automation_risk_score <= 0.7 THEN 'Medium'
        ELSE 'High'
    END AS current_outcome,
    CASE
        WHEN (
            list_has_all(['avg_salary_usd', 'experience_required_years'], unmet)
            AND avg_salary_usd BETWEEN 15000 AND 250000
            AND experience_required_years BETWEEN 0 AND 25
        ) IS NOT TRUE THEN 'Quarantine'
        WHEN automation_risk_score <= 0.25 THEN 'Low'
        WHEN automation_risk_score <= 0.75 THEN 'Medium'
        ELSE 'High'
    END AS proposed_outcome,
    count(*) AS row_count
FROM checked_records
GROUP BY ALL
