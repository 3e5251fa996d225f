WITH instants AS (
    SELECT DISTINCT ON (job_id, moment)
        job_id, coalesce(assessed_at, received_at) AS moment, risk_level
    FROM curated_records
    WHERE job_id IS NOT NULL
    ORDER BY record_id DESC
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY job_id ORDER BY moment)
            - row_number() OVER (PARTITION BY job_id, risk_level ORDER BY moment) AS island
    FROM instants
)
SELECT
    job_id,
    (row_number() OVER periods)::INT AS version,
    risk_level,
    lag(risk_level) OVER periods AS previous_level,
    min(moment) AS valid_from,
    lead(min(moment)) OVER periods AS valid_to,
    count(*) AS assessments
FROM islands
GROUP BY job_id, risk_level, island
WINDOW periods AS (PARTITION BY job_id ORDER BY min(moment))
