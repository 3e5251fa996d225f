WITH written AS (
    SELECT
        'curated' AS destination, record_id, received_at, job_role, industry, notes,
        automation_risk_pct, NULL AS failed_rules
    FROM curated_records
    UNION ALL
    SELECT
        'quarantine', record_id, received_at, job_role, industry, notes,
        NULL, array_to_string(unmet, ',')
    FROM checked_records
    WHERE NOT is_valid
)
SELECT unnest(['csv', 'parquet']) AS file_format, * REPLACE (
    nullif(job_role, '') AS job_role, nullif(industry, '') AS industry, nullif(notes, '') AS notes
)
FROM written
