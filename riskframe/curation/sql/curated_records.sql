-- Valid records with their scores. Rounding goes through text, so that it is half up on the
-- number as printed.
WITH unrounded AS (
    SELECT
        * EXCLUDE (unmet, is_valid, undecided) REPLACE (
            try_cast(trunc(avg_salary_usd) AS INT) AS avg_salary_usd,
            try_cast(trunc(experience_required_years) AS INT) AS experience_required_years,
            try_cast(trunc(training_hours_needed) AS INT) AS training_hours_needed,
            nullif(notes, '') AS notes
        ),
        automation_risk_score * 100 AS automation_risk_pct,
        task_repetition_level * 100 AS task_repetition_pct,
        creativity_requirement * 100 AS creativity_requirement_pct,
        physical_labor_level * 100 AS physical_labor_pct,
        analytical_complexity * 100 AS analytical_complexity_pct,
        social_interaction_level * 100 AS social_interaction_pct,
        (task_repetition_pct + physical_labor_pct + analytical_complexity_pct) / 3
            AS automation_exposure_pct
    FROM checked_records
    WHERE is_valid
)
SELECT
    COLUMNS(lambda name: NOT ends_with(name, '_pct')),
    CASE
        WHEN automation_risk_score <= 0.3 THEN 'Low'
        WHEN automation_risk_score <= 0.7 THEN 'Medium'
        ELSE 'High'
    END AS risk_level,
    round(COLUMNS('_pct$')::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(5, 2)::DOUBLE
FROM unrounded
