WITH cells AS (
    SELECT scope, measure, x, automation_risk_score AS y
    -- The empty extra row keeps the scope 'all' when there are no records.
    FROM (SELECT * FROM scoped_records UNION ALL BY NAME SELECT 'all' AS scope)
    UNPIVOT INCLUDE NULLS (x FOR measure IN (
        task_repetition_level, creativity_requirement, physical_labor_level,
        analytical_complexity, social_interaction_level, avg_salary_usd,
        experience_required_years, job_demand_index, job_growth_rate, skill_complexity_score,
        training_hours_needed, ai_dependency_current, ai_dependency_future
    ))
)
SELECT
    scope, measure,
    count(*) FILTER (isfinite(x)) AS pairs,
    CASE
        WHEN count(DISTINCT x) FILTER (isfinite(x)) > 1
            AND count(DISTINCT y) FILTER (isfinite(x)) > 1
        THEN corr(x, y) FILTER (isfinite(x))
    END AS correlation
FROM cells
GROUP BY scope, measure
