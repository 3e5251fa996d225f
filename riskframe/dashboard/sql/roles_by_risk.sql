SELECT row_number() OVER (ORDER BY round(mean_risk, 6) DESC, job_role)::INT AS position, *
FROM role_measure_means
