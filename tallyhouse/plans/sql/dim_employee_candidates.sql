-- needs: assignments
SELECT employee_id, first_name, last_name, department_id, department_name, job_title, hire_date, gender, marital_status
FROM assignments
JOIN person ON business_entity_id = employee_id
WHERE title_key <> 'buyer'
