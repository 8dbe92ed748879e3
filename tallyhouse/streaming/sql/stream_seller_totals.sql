SELECT
    sales_person_id,
    count(*) AS orders,
    sum(total_due)::DECIMAL(18, 2) AS current_total_sales,
    max(order_date)::DATE AS last_order_day
FROM sales_order_header
JOIN sales_person ON business_entity_id = sales_person_id
GROUP BY ALL
