SELECT record_id, batch_id, job_id, job_role, deliveries, copies
FROM (
    SELECT
        * EXCLUDE (record_id, batch_id, received_at),
        min(record_id) AS record_id,
        arg_min(batch_id, record_id) AS batch_id,
        count(DISTINCT record_id) AS deliveries,
        count(*) AS copies
    FROM (SELECT *, CASE WHEN job_id IS NULL THEN record_id END AS own_line FROM job_records)
    GROUP BY ALL
)
