-- The twelve lines of the prompt over all records.
SELECT *, row_number() OVER (PARTITION BY side ORDER BY extremity, record_id) AS position
FROM prompt_lines
QUALIFY position <= 6
