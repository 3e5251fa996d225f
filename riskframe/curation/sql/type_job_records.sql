SELECT * EXCLUDE (batch_id, received_at, job_id, assessed_at, notes)
FROM typed_records
