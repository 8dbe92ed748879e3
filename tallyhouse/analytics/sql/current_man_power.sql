-- needs: employee_department_versions
SELECT
    department_id,
    lower(rtrim(job_title, ' ')) AS title_key,
    count(DISTINCT employee_id) AS ever_employees,
    count(DISTINCT employee_id) FILTER (DATE '2014-12-31' BETWEEN valid_from AND coalesce(valid_to, DATE '2014-12-31'))
        AS current_employees
FROM employee_department_versions
JOIN employee ON business_entity_id = employee_id
GROUP BY ALL
