SELECT
    COLUMNS(lambda name: name <> 'risk_level' AND NOT ends_with(name, '_pct')),
    automation_risk_pct, risk_level, task_repetition_pct, creativity_requirement_pct,
    physical_labor_pct, analytical_complexity_pct, social_interaction_pct, automation_exposure_pct
FROM curated_records
