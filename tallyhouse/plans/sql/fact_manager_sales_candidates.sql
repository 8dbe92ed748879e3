-- needs: dim_sales, dim_manager
SELECT
    department_id, manager_id, manager_name,
    manager_job_title AS job_title,
    manager_hire_date AS hire_date,
    quota_date, quota,
    current_total_sales AS total_sales
FROM dim_sales
JOIN dim_manager ON manager_id = sales_person_id
WHERE year(quota_date) BETWEEN 2010 AND 2014
