SELECT
    record_id, 'curated' AS destination, job_role, domain, automation_risk_pct, risk_level,
    automation_exposure_pct, NULL AS failed_rules
FROM curated_records
UNION ALL
SELECT record_id, 'quarantine', job_role, domain, NULL, NULL, NULL, failed_rules
FROM quarantine_job_records
