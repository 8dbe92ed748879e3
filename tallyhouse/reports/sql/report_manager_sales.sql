-- needs: fact_manager_sales
SELECT DISTINCT department_id, hire_date, job_title, manager_id, manager_name, quota, total_sales
FROM fact_manager_sales
