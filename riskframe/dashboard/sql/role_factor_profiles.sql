SELECT
    job_role,
    unnest([1, 2, 3, 4, 5]) AS factor_order,
    unnest([
        'Répétitivité', 'Créativité', 'Travail physique', 'Complexité analytique',
        'Interaction sociale'
    ]) AS factor,
    unnest([
        avg(task_repetition_pct), avg(creativity_requirement_pct), avg(physical_labor_pct),
        avg(analytical_complexity_pct), avg(social_interaction_pct)
    ]) AS mean_pct
FROM curated_records
GROUP BY job_role
