-- Each job's latest curated record.
SELECT DISTINCT ON (job_id) *, coalesce(assessed_at, received_at) AS effective_at
FROM curated_records
WHERE job_id IS NOT NULL
ORDER BY effective_at DESC, record_id DESC
