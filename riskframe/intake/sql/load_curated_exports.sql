SELECT
    folder, job_role, industry, education_level, domain,
    numbers[1] AS automation_risk_pct, numbers[2] AS task_repetition_pct,
    numbers[3] AS creativity_requirement_pct, numbers[4] AS physical_labor_pct,
    numbers[5] AS analytical_complexity_pct, numbers[6] AS social_interaction_pct,
    numbers[7] AS automation_exposure_pct, numbers[8] AS avg_salary_usd,
    numbers[9] AS experience_required_years, numbers[10] AS job_demand_index,
    numbers[11] AS job_growth_rate, numbers[12] AS skill_complexity_score,
    numbers[13] AS training_hours_needed, numbers[14] AS ai_dependency_current,
    numbers[15] AS ai_dependency_future
FROM export_rows
JOIN check_export_folders USING (folder)
WHERE status = 'ok'
