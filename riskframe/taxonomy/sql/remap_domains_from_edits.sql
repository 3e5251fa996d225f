WITH winners AS (
    SELECT DISTINCT ON (c.record_id)
        c.record_id, e.edit_id, nullif(trim(e.domain, ' '), '') AS domain
    FROM curated_records c
    JOIN taxonomy_edits e
        ON lower(trim(e.job_role, ' ')) = lower(c.job_role) AND e.valid_from <= c.received_at
    ORDER BY e.valid_from DESC, e.edit_id DESC
)
SELECT
    record_id, c.job_role, c.domain AS builtin_domain, w.edit_id,
    coalesce(w.domain, c.domain) AS domain
FROM curated_records c
LEFT JOIN winners w USING (record_id)
