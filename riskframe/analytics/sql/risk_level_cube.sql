SELECT
    domain, industry, education_level, ai_tool_availability,
    count(*) AS row_count,
    count(*) FILTER (risk_level = 'Low') AS low_rows,
    count(*) FILTER (risk_level = 'Medium') AS medium_rows,
    count(*) FILTER (risk_level = 'High') AS high_rows,
    avg(automation_risk_pct) AS mean_risk,
    avg(automation_exposure_pct) AS mean_exposure
FROM curated_records
GROUP BY CUBE (domain, industry, education_level, ai_tool_availability)
HAVING count(*) > 0
