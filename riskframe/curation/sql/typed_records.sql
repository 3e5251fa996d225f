-- Every record with trimmed text and numeric measures.
SELECT
    record_id, batch_id, received_at, job_id, assessed_at,
    trim(job_role, ' ') AS job_role,
    trim(industry, ' ') AS industry,
    trim(education_level, ' ') AS education_level,
    coalesce(nullif(trim(ai_tool_availability, ' '), ''), 'Unknown') AS ai_tool_availability,
    try_cast(regexp_extract(
        COLUMNS(* EXCLUDE (
            record_id, batch_id, received_at, job_id, assessed_at,
            job_role, industry, education_level, ai_tool_availability, notes
        )),
        '^\s*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)\s*$', 1
    ) AS DOUBLE),
    notes
FROM job_records
