-- needs: dim_employee, dim_training, dim_manager, dim_department, dim_job_role, dim_sales, dim_date
-- needs: dim_product_sales, dim_customer, fact_man_power, fact_employee_performance, fact_manager_sales
-- needs: fact_employee_training, fact_internet_sales
SELECT *, candidate_rows - stored_rows AS rejected_rows
FROM (
    SELECT 'dim_employee', count(*), (SELECT count(*) FROM dim_employee) FROM dim_employee_candidates
    UNION ALL SELECT 'dim_training', count(*), (SELECT count(*) FROM dim_training) FROM dim_training_candidates
    UNION ALL SELECT 'dim_manager', count(*), (SELECT count(*) FROM dim_manager) FROM dim_manager_candidates
    UNION ALL SELECT 'dim_department', count(*), (SELECT count(*) FROM dim_department) FROM dim_department_candidates
    UNION ALL SELECT 'dim_job_role', count(*), (SELECT count(*) FROM dim_job_role) FROM dim_job_role_candidates
    UNION ALL SELECT 'dim_sales', count(*), (SELECT count(*) FROM dim_sales) FROM dim_sales_candidates
    UNION ALL SELECT 'dim_date', count(*), count(*) FROM dim_date
    UNION ALL SELECT 'dim_product_sales', count(*), (SELECT count(*) FROM dim_product_sales)
        FROM dim_product_sales_candidates
    UNION ALL SELECT 'dim_customer', count(*), (SELECT count(*) FROM dim_customer) FROM dim_customer_candidates
    UNION ALL SELECT 'fact_man_power', count(*), (SELECT count(*) FROM fact_man_power) FROM fact_man_power_candidates
    UNION ALL SELECT 'fact_employee_performance', count(*), count(*) FROM fact_employee_performance
    UNION ALL SELECT 'fact_manager_sales', count(*), (SELECT count(*) FROM fact_manager_sales)
        FROM fact_manager_sales_candidates
    UNION ALL SELECT 'fact_employee_training', count(*), (SELECT count(*) FROM fact_employee_training)
        FROM fact_employee_training_candidates
    UNION ALL SELECT 'fact_internet_sales', count(*), (SELECT count(*) FROM fact_internet_sales)
        FROM fact_internet_sales_candidates
) AS counts (table_name, candidate_rows, stored_rows)
