-- needs: fact_internet_sales
SELECT
    grouping(product_category, territory_id, order_year)::INTEGER AS rolled_up,
    product_category, territory_id, order_year,
    count(*) AS fact_rows,
    count(DISTINCT customer_id) AS customers
FROM fact_internet_sales
JOIN sales_customer USING (customer_id)
JOIN (SELECT sales_order_id, year(order_date)::INTEGER AS order_year FROM sales_order_header) USING (sales_order_id)
GROUP BY CUBE (product_category, territory_id, order_year)
HAVING count(*) > 0
