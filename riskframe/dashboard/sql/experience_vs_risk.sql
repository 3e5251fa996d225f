SELECT position, job_role, mean_risk, greatest(mean_experience, 0) AS education_score
FROM roles_by_risk
WHERE position <= 10
