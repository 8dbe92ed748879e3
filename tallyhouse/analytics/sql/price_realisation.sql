-- needs: catalog_lines
SELECT
    product_category_id,
    date_trunc('quarter', order_date)::DATE AS quarter_start,
    online_order_flag = 1 AS online_order_flag,
    count(*) AS line_count,
    count(*) FILTER (unit_price < standard_cost) AS lines_below_cost,
    sum(order_qty * list_price) AS list_value,
    sum(order_qty * unit_price) AS revenue,
    if(list_value > 0, revenue::DOUBLE / list_value::DOUBLE, NULL) AS realisation
FROM catalog_lines
WHERE unit_price IS NOT NULL AND list_price IS NOT NULL
GROUP BY 1, 2, 3
