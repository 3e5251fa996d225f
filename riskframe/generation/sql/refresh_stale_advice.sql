WITH runs AS (
    SELECT 'first' AS run, * FROM prompt_lines WHERE received_at < DATE '2025-12-01'
    UNION ALL
    SELECT 'second', * FROM prompt_lines
),
shown AS (
    SELECT *
    FROM runs
    QUALIFY row_number() OVER (
        PARTITION BY run, domain, industry, side ORDER BY extremity, record_id
    ) <= 6
),
blocks AS (
    SELECT
        run, domain, industry,
        string_agg(line, chr(10) ORDER BY extremity, record_id) FILTER (side = 'high')
            AS high_block,
        string_agg(line, chr(10) ORDER BY extremity, record_id) FILTER (side = 'low')
            AS low_block,
        '1. Personnes exposées' || string_agg(
            chr(10) || job_role || ' : à revoir', '' ORDER BY side, extremity, record_id
        ) AS recommendations
    FROM shown
    GROUP BY run, domain, industry
)
SELECT
    new.domain, new.industry,
    CASE
        WHEN old.run IS NULL THEN 'new'
        WHEN old.high_block = new.high_block AND old.low_block = new.low_block THEN 'kept'
        ELSE 'refreshed'
    END AS status,
    if(status = 'refreshed', 2, 1) AS answers,
    new.high_block, new.low_block, new.recommendations
FROM blocks new
LEFT JOIN blocks old
    ON old.run = 'first' AND old.domain = new.domain AND old.industry = new.industry
WHERE new.run = 'second'
