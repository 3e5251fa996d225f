SELECT
    u.object_key,
    coalesce([lower(name) FOR name IN l.fields], []) AS header,
    [
        'job_role', 'industry', 'education_level', 'ai_tool_availability',
        'automation_risk_score', 'task_repetition_level', 'creativity_requirement',
        'physical_labor_level', 'analytical_complexity', 'social_interaction_level',
        'avg_salary_usd', 'experience_required_years', 'job_demand_index', 'job_growth_rate',
        'skill_complexity_score', 'training_hours_needed', 'ai_dependency_current',
        'ai_dependency_future'
    ] AS expected
FROM raw_uploads u
LEFT JOIN file_lines l ON l.kind = 'upload' AND l.object_key = u.object_key AND l.line_no = 1
