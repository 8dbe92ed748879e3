-- needs: dim_sales, dim_employee
SELECT
    row_number() OVER (ORDER BY sales_person_id, department_id, quota_date) AS fact_personel_sales_id,
    sales_person_id, department_id,
    first_name AS name,
    hire_date, quota, quota_date, commission_pct, sales_last_year, current_total_sales
FROM dim_sales
JOIN dim_employee ON employee_id = sales_person_id
WHERE year(quota_date) BETWEEN 2012 AND 2015
