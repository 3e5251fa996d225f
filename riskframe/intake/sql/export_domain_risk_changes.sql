WITH figures AS (
    SELECT folder, domain, count(*) AS row_count, avg(automation_risk_pct) AS mean_risk
    FROM load_curated_exports
    WHERE domain IS NOT NULL
    GROUP BY folder, domain
),
runs AS (
    SELECT
        folder,
        split_part(folder, '/', 2) AS team,
        lag(folder) OVER (PARTITION BY team ORDER BY max(written_at), folder) AS previous_folder
    FROM export_headers
    WHERE folder IN (SELECT folder FROM figures)
    GROUP BY folder
)
SELECT
    f.folder, f.domain, r.team, f.row_count, f.mean_risk, r.previous_folder,
    p.mean_risk AS previous_mean_risk
FROM figures f
JOIN runs r ON r.folder = f.folder
LEFT JOIN figures p ON p.folder = r.previous_folder AND p.domain = f.domain
