SELECT
    job_role,
    count(*) AS row_count,
    avg(automation_risk_pct) AS mean_risk,
    avg(avg_salary_usd) AS mean_salary,
    avg(job_demand_index) FILTER (NOT isnan(job_demand_index)) AS mean_demand,
    avg(training_hours_needed) AS mean_training_hours,
    avg(ai_dependency_future) FILTER (NOT isnan(ai_dependency_future)) AS mean_ai_future,
    avg(experience_required_years) AS mean_experience
FROM curated_records
GROUP BY job_role
