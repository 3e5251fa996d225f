SELECT
    industry, side,
    row_number() OVER (PARTITION BY industry, side ORDER BY extremity, record_id)::INT AS position,
    record_id, job_role, automation_risk_pct
FROM sided_records
QUALIFY position <= 6
