WITH failures AS (
    SELECT column_name AS rule, coalesce(trim(text, ' '), '') = '' AS missing, number, unmet
    FROM raw_cells
    JOIN (SELECT DISTINCT record_id, unmet FROM checked_records) USING (record_id)
    WHERE column_name IN unmet
)
SELECT
    rule,
    count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (NOT missing AND number IS NULL) AS malformed_rows,
    count(number) AS out_of_range_rows,
    count(missing) AS failed_rows,
    count(*) FILTER (len(unmet) = 1) AS sole_cause_rows
FROM unnest([
    'job_role', 'industry', 'education_level', 'automation_risk_score', 'task_repetition_level',
    'creativity_requirement', 'physical_labor_level', 'analytical_complexity',
    'social_interaction_level', 'avg_salary_usd', 'experience_required_years'
]) AS rules(rule)
LEFT JOIN failures USING (rule)
GROUP BY rule
