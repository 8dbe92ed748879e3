-- Order lines of a known order, product and subcategory, with when the line and the order were recorded.
SELECT
    product_id, product_name, standard_cost, list_price, sales_order_id, order_qty,
    subcategory_name AS product_subcategory,
    category_name AS product_category,
    online_order_flag::INTEGER AS online_order_flag,
    product_category_id, unit_price, order_date,
    line.modified_date AS line_recorded,
    sale.modified_date AS order_recorded
FROM sales_order_detail AS line
JOIN sales_order_header AS sale USING (sales_order_id)
JOIN product USING (product_id)
JOIN product_subcategory USING (product_subcategory_id)
