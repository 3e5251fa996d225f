SELECT row_number() OVER (ORDER BY job_role) AS position, job_role, domain, count(*) AS row_count
FROM curated_records
GROUP BY job_role, domain
