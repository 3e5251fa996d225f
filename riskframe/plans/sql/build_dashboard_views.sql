WITH items(view_name, position, item, plotted) AS (
    SELECT 'overall_mean_risk', 1, 'all', MAP {'mean_risk': mean_risk}
    FROM overall_mean_risk
    UNION ALL
    SELECT 'risk_by_domain', position, domain, MAP {'mean_risk': mean_risk}
    FROM risk_by_domain
    UNION ALL
    SELECT 'top_risk_roles', position, job_role, MAP {'mean_risk': mean_risk}
    FROM top_risk_roles
    UNION ALL
    SELECT 'selected_role_profile', position, factor, MAP {'mean_pct': mean_pct}
    FROM selected_role_profile
    UNION ALL
    SELECT 'strategic_roles', position, job_role,
        MAP {'mean_risk': mean_risk, 'mean_salary': mean_salary, 'mean_demand': mean_demand}
    FROM strategic_roles
    UNION ALL
    SELECT 'upskilling_roles', position, job_role,
        MAP {'mean_training_hours': mean_training_hours, 'mean_ai_future': mean_ai_future}
    FROM upskilling_roles
    UNION ALL
    SELECT 'experience_vs_risk', position, job_role,
        MAP {'mean_risk': mean_risk, 'education_score': education_score}
    FROM experience_vs_risk
    UNION ALL
    SELECT 'salary_vs_risk', position, job_role,
        MAP {'mean_risk': mean_risk, 'mean_salary': mean_salary}
    FROM salary_vs_risk
)
SELECT
    view_name, position, item,
    unnest(map_keys(plotted)) AS measure,
    unnest(map_values(plotted)) AS value
FROM items
