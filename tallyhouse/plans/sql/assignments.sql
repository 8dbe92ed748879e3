-- Every stay of a known employee in a known department.
SELECT business_entity_id AS employee_id, * EXCLUDE (business_entity_id), lower(rtrim(job_title, ' ')) AS title_key
FROM employee_department_history
JOIN employee USING (business_entity_id)
JOIN department USING (department_id)
