SELECT
    row_number() OVER (ORDER BY place DESC)::INT AS position,
    job_role, mean_training_hours, mean_ai_future,
    round_even(mean_training_hours, 0)::BIGINT || ' h' AS label
FROM (
    SELECT *, row_number() OVER (
        ORDER BY round(mean_training_hours, 6) DESC NULLS LAST, job_role
    ) AS place
    FROM role_measure_means
)
WHERE place <= 12
