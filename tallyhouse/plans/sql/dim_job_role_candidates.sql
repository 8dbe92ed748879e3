-- needs: assignments
SELECT
    row_number() OVER (ORDER BY title_key NULLS FIRST, department_id) AS job_role_id,
    department_id,
    min(job_title) AS job_title,
    count(*) AS employee_count
FROM assignments
GROUP BY title_key, department_id
