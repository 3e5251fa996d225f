-- Typed records with their domain, and their unmet rules in alphabetical order.
WITH tested AS (
    SELECT t.*, coalesce(b.domain, 'Other') AS domain, map_entries(MAP {
        'analytical_complexity': analytical_complexity BETWEEN 0 AND 1,
        'automation_risk_score': automation_risk_score BETWEEN 0 AND 1,
        'avg_salary_usd': avg_salary_usd BETWEEN 30000 AND 180000,
        'creativity_requirement': creativity_requirement BETWEEN 0 AND 1,
        'education_level': coalesce(education_level, '') <> '',
        'experience_required_years': experience_required_years BETWEEN 0 AND 14,
        'industry': coalesce(industry, '') <> '',
        'job_role': coalesce(job_role, '') <> '',
        'physical_labor_level': physical_labor_level BETWEEN 0 AND 1,
        'social_interaction_level': social_interaction_level BETWEEN 0 AND 1,
        'task_repetition_level': task_repetition_level BETWEEN 0 AND 1
    }) AS checks
    FROM typed_records t
    LEFT JOIN builtin_roles b ON lower(t.job_role) = b.role_key
)
SELECT
    * EXCLUDE (checks),
    [c.key FOR c IN checks IF c.value IS NOT TRUE] AS unmet,
    len(unmet) = 0 AS is_valid,
    NOT is_valid AND len([c.key FOR c IN checks IF c.value IS FALSE]) = 0 AS undecided
FROM tested
