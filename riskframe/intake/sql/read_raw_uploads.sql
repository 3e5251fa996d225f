SELECT
    object_key,
    v[1] AS job_role, v[2] AS industry, v[3] AS education_level, v[4] AS ai_tool_availability,
    v[5] AS automation_risk_score, v[6] AS task_repetition_level, v[7] AS creativity_requirement,
    v[8] AS physical_labor_level, v[9] AS analytical_complexity, v[10] AS social_interaction_level,
    v[11] AS avg_salary_usd, v[12] AS experience_required_years, v[13] AS job_demand_index,
    v[14] AS job_growth_rate, v[15] AS skill_complexity_score, v[16] AS training_hours_needed,
    v[17] AS ai_dependency_current, v[18] AS ai_dependency_future
FROM (
    SELECT object_key, [nullif(fields[list_position(header, n)], '') FOR n IN expected] AS v
    FROM file_lines
    JOIN upload_headers USING (object_key)
    JOIN audit_upload_headers USING (object_key)
    WHERE kind = 'upload' AND line_no > 1 AND status IN ('standard', 'rearranged')
)
