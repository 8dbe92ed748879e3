-- needs: fact_employee_training_candidates
SELECT *
FROM fact_employee_training_candidates
WHERE department_name IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY training_id, manager_id, lower(rtrim(department_name, ' '))) = 1
    AND length(training_location) <= 20
