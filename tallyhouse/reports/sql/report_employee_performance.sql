-- needs: fact_employee_performance
SELECT DISTINCT
    commission_pct, current_total_sales, department_id, fact_personel_sales_id, hire_date, name, quota, sales_last_year
FROM fact_employee_performance
