-- One row per record and input column, with its text and the number that the text spells.
SELECT record_id, column_name, text, try_cast(regexp_extract(
    text, '^\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*$', 1
) AS DOUBLE) AS number
FROM job_records
UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    COLUMNS(* EXCLUDE (record_id, batch_id, received_at, job_id, assessed_at, notes))
))
