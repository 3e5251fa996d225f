WITH exact AS (
    SELECT *, automation_risk_pct::DECIMAL(9, 2) AS risk FROM curated_records
),
quartiles AS (
    SELECT
        job_role,
        list(risk ORDER BY risk)[(count(*) + 3) // 4] AS low,
        list(risk ORDER BY risk)[(3 * count(*) + 3) // 4] AS high
    FROM exact
    GROUP BY job_role
)
SELECT DISTINCT
    record_id, job_role, automation_risk_pct, low::DOUBLE AS q1, high::DOUBLE AS q3,
    CASE WHEN risk < low THEN 'low' ELSE 'high' END AS side
FROM exact
JOIN quartiles USING (job_role)
WHERE risk NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
