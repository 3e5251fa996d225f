SELECT
    * EXCLUDE (batch_id, received_at, job_id, assessed_at, notes, unmet, is_valid, undecided),
    array_to_string(unmet, ',') AS failed_rules,
    undecided
FROM checked_records
WHERE NOT is_valid
