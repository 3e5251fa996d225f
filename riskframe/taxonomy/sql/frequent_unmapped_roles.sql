SELECT
    row_number() OVER (ORDER BY count(*) DESC, lower(job_role))::INT AS position,
    lower(job_role) AS role_key,
    count(*) AS estimated_rows
FROM checked_records
WHERE job_role <> '' AND domain = 'Other'
GROUP BY lower(job_role)
QUALIFY position <= 25
