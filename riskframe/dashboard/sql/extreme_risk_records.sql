SELECT
    scope, side,
    row_number() OVER (PARTITION BY scope, side ORDER BY extremity, record_id)::INT AS position,
    record_id, job_role, automation_risk_pct, automation_exposure_pct
FROM (SELECT unnest([domain, 'all']) AS scope, * FROM sided_records)
QUALIFY position <= 6
