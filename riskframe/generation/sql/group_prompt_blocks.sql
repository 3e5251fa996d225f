-- The data in each group's prompt. The instructions around it are freely worded.
SELECT
    domain, industry,
    count(*) FILTER (side = 'high') AS row_count,
    array_to_string((list(line ORDER BY extremity, record_id) FILTER (side = 'high'))[1:6], chr(10))
        AS high_block,
    array_to_string((list(line ORDER BY extremity, record_id) FILTER (side = 'low'))[1:6], chr(10))
        AS low_block
FROM prompt_lines
GROUP BY domain, industry
