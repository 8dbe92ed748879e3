WITH products AS (
    SELECT sales_order_id, product_id, (greatest(sum(order_qty * unit_price), 0) * 10000)::HUGEINT AS weight
    FROM sales_order_detail
    GROUP BY ALL
),
shares AS (
    SELECT
        products.*,
        (total_due::DECIMAL(30, 2) * 100)::HUGEINT AS order_cents,
        coalesce(order_cents * weight // nullif(sum(weight) OVER whole, 0), order_cents // count(*) OVER whole) AS cents
    FROM products
    JOIN sales_order_header USING (sales_order_id)
    WHERE total_due IS NOT NULL
    WINDOW whole AS (PARTITION BY sales_order_id)
)
SELECT
    sales_order_id, product_id,
    ((cents + if(row_number() OVER by_value = 1, order_cents - sum(cents) OVER whole, 0)) * 0.01)::DECIMAL(18, 2)
        AS allocated_total
FROM shares
WINDOW whole AS (PARTITION BY sales_order_id), by_value AS (whole ORDER BY weight DESC, product_id)
