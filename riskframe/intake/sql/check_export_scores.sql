SELECT
    folder,
    count(*) AS row_count,
    count(*) FILTER (least(*COLUMNS('_pct$')) < 0 OR greatest(*COLUMNS('_pct$')) > 100)
        AS percent_faults,
    count(*) FILTER (
        avg_salary_usd NOT BETWEEN 30000 AND 180000
        OR experience_required_years NOT BETWEEN 0 AND 14
    ) AS bound_faults,
    count(*) FILTER (round(abs(
        automation_exposure_pct
        - (task_repetition_pct + physical_labor_pct + analytical_complexity_pct) / 3
    ), 6) > 0.01) AS exposure_faults,
    percent_faults + bound_faults + exposure_faults = 0 AS consistent
FROM load_curated_exports
GROUP BY folder
