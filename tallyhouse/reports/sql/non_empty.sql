-- needs: fact_employee_performance
SELECT DISTINCT department_id, sales_person_id, name, sales_last_year, current_total_sales
FROM fact_employee_performance
WHERE sales_last_year IS NOT NULL OR current_total_sales IS NOT NULL
