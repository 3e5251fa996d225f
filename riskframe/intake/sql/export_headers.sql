SELECT
    e.object_key, e.written_at,
    regexp_extract(e.object_key, '^.*/') AS folder,
    e.object_key LIKE '%.csv' OR e.object_key LIKE '%part-%' AS is_data,
    coalesce(l.fields, []) AS header,
    [
        'automation_risk_pct', 'task_repetition_pct', 'creativity_requirement_pct',
        'physical_labor_pct', 'analytical_complexity_pct', 'social_interaction_pct',
        'automation_exposure_pct'
    ] AS percent_names,
    [
        'avg_salary_usd', 'experience_required_years', 'job_demand_index', 'job_growth_rate',
        'skill_complexity_score', 'training_hours_needed', 'ai_dependency_current',
        'ai_dependency_future'
    ] AS enriched_names
FROM export_files e
LEFT JOIN file_lines l ON l.kind = 'export' AND l.object_key = e.object_key AND l.line_no = 1
