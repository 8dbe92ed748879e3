SELECT
    customer_id,
    max(order_date)::DATE AS last_order_day,
    count(*) AS orders,
    coalesce(sum(total_due), 0) AS total_due
FROM sales_order_header
JOIN sales_customer USING (customer_id)
GROUP BY ALL
