WITH mentions AS (
    SELECT
        lower(job_role) AS role_key,
        count(DISTINCT response_id) FILTER (section = 'Personnes exposées') AS exposed_docs,
        count(DISTINCT response_id) FILTER (section = 'Entreprises') AS employer_docs,
        count(DISTINCT response_id) FILTER (section = 'Postes à préserver') AS preserve_docs
    FROM document_advice
    WHERE job_role <> ''
    GROUP BY role_key
),
measured AS (
    SELECT lower(job_role) AS role_key, count(*) AS records, avg(automation_risk_pct) AS mean_risk
    FROM curated_records
    GROUP BY role_key
)
SELECT
    mentions.*,
    coalesce(records, 0) AS curated_rows,
    mean_risk,
    CASE
        WHEN round(mean_risk, 6) <= 30 THEN exposed_docs
        WHEN round(mean_risk, 6) > 70 THEN preserve_docs
        ELSE 0
    END AS contradicting_docs
FROM mentions
LEFT JOIN measured USING (role_key)
