WITH roles AS (
    SELECT
        lower(job_role) AS role_key, count(*) AS curated_rows, avg(automation_risk_pct) AS mean_risk
    FROM curated_records
    GROUP BY ALL
),
decisions(decision, section) AS (
    VALUES
        ('retrain', 'Personnes exposées'),
        ('invest', 'Entreprises'),
        ('preserve', 'Postes à préserver')
),
lines AS (
    SELECT
        lower(job_role) AS role_key, section, response_id,
        lower(lead_text) AS top_lead, lower(detail) AS top_detail
    FROM split_advice_parts
),
mentions AS (
    SELECT role_key, section, count(DISTINCT response_id) AS n FROM lines GROUP BY ALL
),
leads AS (
    SELECT DISTINCT ON (role_key, section)
        role_key, section, top_lead, count(DISTINCT response_id) AS n
    FROM lines
    WHERE top_lead IS NOT NULL
    GROUP BY role_key, section, top_lead
    ORDER BY n DESC, top_lead
),
details AS (
    SELECT DISTINCT ON (role_key, section)
        role_key, section, top_detail, count(DISTINCT response_id) AS n
    FROM lines
    WHERE top_detail IS NOT NULL
    GROUP BY role_key, section, top_detail
    ORDER BY n DESC, top_detail
)
SELECT
    role_key, decision, curated_rows, mean_risk, coalesce(mentions.n, 0) AS documents,
    top_lead, coalesce(leads.n, 0) AS lead_documents,
    top_detail, coalesce(details.n, 0) AS detail_documents
FROM roles
JOIN decisions ON if(decision = 'preserve', round(mean_risk, 6) <= 30, round(mean_risk, 6) > 70)
LEFT JOIN mentions USING (role_key, section)
LEFT JOIN leads USING (role_key, section)
LEFT JOIN details USING (role_key, section)
