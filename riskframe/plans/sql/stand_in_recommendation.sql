-- The data in that prompt, and what the stand-in model answers.
SELECT
    coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (side = 'high'), '') AS high_block,
    coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (side = 'low'), '') AS low_block,
    concat(
        '1. Personnes exposées',
        string_agg(chr(10) || job_role || ' : à revoir', '' ORDER BY side, position)
    ) AS recommendations
FROM overall_prompt_rows
