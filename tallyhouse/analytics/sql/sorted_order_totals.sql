SELECT territory_id, online_order_flag, list(total_due ORDER BY total_due) AS totals
FROM sales_order_header
LEFT JOIN sales_customer USING (customer_id)
WHERE total_due IS NOT NULL
GROUP BY ALL
