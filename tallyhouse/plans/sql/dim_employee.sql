-- needs: dim_employee_candidates
SELECT *
FROM dim_employee_candidates
QUALIFY count(*) OVER (PARTITION BY employee_id, department_id) = 1
    AND greatest(0, length(rtrim(first_name, ' ')), length(rtrim(last_name, ' '))) <= 50
    AND greatest(0, length(rtrim(department_name, ' ')), length(rtrim(job_title, ' '))) <= 50
    AND greatest(0, length(rtrim(gender, ' ')), length(rtrim(marital_status, ' '))) <= 1
