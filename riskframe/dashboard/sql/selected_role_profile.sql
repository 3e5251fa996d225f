SELECT *, printf('%.1f%%', round_even(mean_pct * 10, 0) / 10) AS label
FROM (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS position,
        unnest([
            'Répétitivité', 'Créativité', 'Travail physique', 'Complexité analytique',
            'Interaction sociale'
        ]) AS factor,
        unnest([
            avg(task_repetition_pct), avg(creativity_requirement_pct), avg(physical_labor_pct),
            avg(analytical_complexity_pct), avg(social_interaction_pct)
        ]) AS mean_pct
    FROM curated_records
    WHERE job_role = 'Customer Support'
)
