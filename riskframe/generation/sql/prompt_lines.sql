-- Each curated record as it would be shown to the model on either side.
SELECT *, format('job_role: {} ; automation_risk_pct: {} ; ', job_role, automation_risk_pct) || CASE
    WHEN side = 'high' THEN format(
        'task_repetition_pct: {} ; creativity_requirement_pct: {}',
        task_repetition_pct, creativity_requirement_pct
    )
    ELSE format(
        'creativity_requirement_pct: {} ; analytical_complexity_pct: {} ; '
            || 'social_interaction_pct: {}',
        creativity_requirement_pct, analytical_complexity_pct, social_interaction_pct
    )
END AS line
FROM sided_records
