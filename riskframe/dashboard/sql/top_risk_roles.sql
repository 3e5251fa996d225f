SELECT
    row_number() OVER (ORDER BY r.position DESC)::INT AS position,
    job_role,
    mean_risk,
    printf('%.1f%%', round_even(mean_risk * 10, 0) / 10) AS label
FROM roles_by_risk r
WHERE r.position <= 10
