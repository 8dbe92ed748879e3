-- needs: dim_product_sales
SELECT
    (3 - grouping(product_category) - grouping(product_subcategory) - grouping(product_id))::INTEGER AS depth,
    product_category, product_subcategory, product_id,
    count(DISTINCT sales_order_id) AS orders,
    sum(order_qty)::BIGINT AS quantity,
    coalesce(sum(order_qty) FILTER (online_order_flag = 1), 0)::BIGINT AS online_quantity,
    sum(order_qty * list_price) AS list_value,
    sum(order_qty * (list_price - standard_cost)) AS margin
FROM dim_product_sales
GROUP BY ROLLUP (product_category, product_subcategory, product_id)
HAVING count(*) > 0
