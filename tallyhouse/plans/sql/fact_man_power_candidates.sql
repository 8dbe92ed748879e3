-- needs: dim_department, dim_manager, dim_job_role, dim_employee
WITH roles AS (
    SELECT job_role_id, department_id, job_title, (
        SELECT count(*)
        FROM dim_employee AS holder
        WHERE lower(rtrim(holder.job_title, ' ')) = lower(rtrim(dim_job_role.job_title, ' '))
    ) AS holders
    FROM dim_job_role
)
SELECT
    row_number() OVER (ORDER BY department_id, manager_id, job_role_id) AS fact_man_power_id,
    department_id, department_name, manager_id, manager_name, job_role_id, job_title,
    holders AS number_of_employees
FROM roles
JOIN dim_manager USING (department_id)
JOIN dim_department USING (department_id)
WHERE holders > 0
