SELECT
    domain, risk_level,
    CASE
        WHEN automation_exposure_pct <= 30 THEN 'Low'
        WHEN automation_exposure_pct <= 70 THEN 'Medium'
        ELSE 'High'
    END AS exposure_level,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY domain) AS domain_share,
    avg(abs(automation_exposure_pct - automation_risk_pct)) AS mean_gap
FROM curated_records
GROUP BY domain, risk_level, exposure_level
