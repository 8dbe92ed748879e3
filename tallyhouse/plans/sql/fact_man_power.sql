-- needs: fact_man_power_candidates, dim_employee
SELECT *
FROM fact_man_power_candidates AS candidate
SEMI JOIN dim_employee ON employee_id = manager_id AND dim_employee.department_id = candidate.department_id
