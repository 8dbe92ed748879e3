SELECT
    year(order_date)::INTEGER AS order_year,
    product_id,
    count(*) AS line_count,
    (sum(count(*)) OVER (PARTITION BY order_year))::BIGINT AS year_lines
FROM sales_order_detail
JOIN sales_order_header USING (sales_order_id)
GROUP BY order_year, product_id
QUALIFY line_count >= 0.002 * year_lines
