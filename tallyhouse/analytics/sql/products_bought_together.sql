WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail)
),
pairs AS (
    SELECT
        one.product_id AS product_a,
        other.product_id AS product_b,
        count(*) AS orders_both,
        one.orders AS orders_a,
        other.orders AS orders_b
    FROM baskets AS one
    JOIN baskets AS other ON other.sales_order_id = one.sales_order_id AND one.product_id < other.product_id
    GROUP BY ALL
)
SELECT *, orders_both * (SELECT count(DISTINCT sales_order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
WHERE orders_both >= 3
