SELECT position, job_role, mean_risk, mean_salary, mean_demand
FROM roles_by_risk
WHERE position <= 20
