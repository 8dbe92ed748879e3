-- needs: dim_customer, dim_product_sales
SELECT
    customer_id, address_id, product_id, product_name, product_category, product_subcategory, sales_order_id,
    list_price::DECIMAL(18, 2) AS list_price,
    total_due
FROM dim_product_sales
JOIN dim_customer USING (sales_order_id)
WHERE online_order_flag = 1
