WITH orders AS (
    SELECT
        sales_order_id,
        count(customer_id) > 0 AS has_header,
        max(total_due - coalesce(tax_amt, 0) - coalesce(freight, 0))::DECIMAL(38, 4) AS header_amount,
        sum(order_qty * unit_price::DECIMAL(28, 4)) AS line_amount,
        count(order_qty) AS line_count,
        count(unit_price) AS priced_lines
    FROM sales_order_header
    FULL JOIN sales_order_detail USING (sales_order_id)
    GROUP BY ALL
)
SELECT
    sales_order_id,
    CASE
        WHEN NOT has_header THEN 'no_header'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN header_amount IS NULL OR priced_lines < line_count THEN 'missing_amount'
        WHEN header_amount <> line_amount THEN 'differs'
    END AS problem,
    header_amount, line_amount, line_count
FROM orders
WHERE problem IS NOT NULL
