SELECT position, job_role, mean_risk, mean_salary
FROM roles_by_risk
WHERE position <= 10
