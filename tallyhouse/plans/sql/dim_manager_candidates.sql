-- needs: assignments
SELECT
    employee_id AS manager_id,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS manager_name,
    department_id,
    job_title AS manager_job_title,
    hire_date AS manager_hire_date
FROM assignments
JOIN person ON business_entity_id = employee_id
WHERE contains(title_key, 'manager')
