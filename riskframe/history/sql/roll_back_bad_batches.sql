WITH withdrawn AS (
    SELECT batch_id FROM batch_quality_status WHERE status = 'critical'
    UNION
    SELECT batch_id FROM batch_risk_drift WHERE drifted
),
remaining AS (
    SELECT DISTINCT ON (job_id) *, coalesce(assessed_at, received_at) AS effective_at
    FROM curated_records
    WHERE batch_id NOT IN (SELECT batch_id FROM withdrawn)
    ORDER BY effective_at DESC, record_id DESC
)
SELECT
    lost.job_id, if(r.job_id IS NULL, 'removed', 'restored') AS outcome,
    lost.record_id AS withdrawn_record_id, lost.automation_risk_pct AS withdrawn_risk,
    r.record_id, r.effective_at, r.automation_risk_pct, r.risk_level
FROM current_assessments lost
LEFT JOIN remaining r ON r.job_id = lost.job_id
WHERE lost.batch_id IN (SELECT batch_id FROM withdrawn)
