SELECT record_id, job_role, industry, domain
FROM checked_records
