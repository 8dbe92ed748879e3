SELECT order_date::DATE AS order_day, online_order_flag, count(*) AS orders, coalesce(sum(total_due), 0) AS total_due
FROM sales_order_header
WHERE modified_date::DATE - order_date::DATE <= 7
GROUP BY ALL
