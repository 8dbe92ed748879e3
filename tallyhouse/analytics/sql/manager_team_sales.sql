-- needs: dim_manager, employee_department_versions
SELECT
    manager_id, manager.department_id,
    date_trunc('quarter', order_date)::DATE AS quarter_start,
    coalesce(sum(total_due) FILTER (sales_person_id = manager_id), 0) AS own_sales,
    coalesce(sum(total_due) FILTER (sales_person_id <> manager_id), 0) AS team_sales,
    count(DISTINCT sales_person_id) FILTER (sales_person_id <> manager_id) AS team_sellers
FROM sales_order_header
JOIN employee_department_versions AS seller
    ON seller.employee_id = sales_person_id
    AND order_date::DATE BETWEEN seller.valid_from AND coalesce(seller.valid_to, order_date::DATE)
JOIN employee_department_versions AS manager
    ON manager.department_id = seller.department_id
    AND order_date::DATE BETWEEN manager.valid_from AND coalesce(manager.valid_to, order_date::DATE)
JOIN dim_manager ON manager_id = manager.employee_id AND dim_manager.department_id = manager.department_id
GROUP BY ALL
