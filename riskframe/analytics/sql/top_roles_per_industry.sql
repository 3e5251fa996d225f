SELECT
    industry,
    row_number() OVER (
        PARTITION BY industry ORDER BY round(avg(automation_risk_pct), 6) DESC, job_role
    )::INT AS position,
    job_role,
    count(*) AS row_count,
    avg(automation_risk_pct) AS mean_risk,
    any_value(industry_risk) AS industry_mean_risk
FROM (
    SELECT *, avg(automation_risk_pct) OVER (PARTITION BY industry) AS industry_risk
    FROM curated_records
)
GROUP BY industry, job_role
HAVING count(*) >= 5
QUALIFY position <= 10
