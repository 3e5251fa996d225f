SELECT
    job_id, record_id, effective_at, job_role, domain, automation_risk_pct, risk_level,
    automation_exposure_pct, avg_salary_usd
FROM current_assessments
