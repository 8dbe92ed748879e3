WITH quarterly AS (
    SELECT
        sales_person_id, commission_pct,
        date_trunc('quarter', order_date)::DATE AS quarter_start,
        coalesce(sum(total_due), 0) AS sales_total
    FROM sales_order_header
    JOIN sales_person ON business_entity_id = sales_person_id
    GROUP BY ALL
)
SELECT
    sales_person_id, quarter_start, sales_total,
    (sales_total * commission_pct)::DECIMAL(38, 2) AS commission,
    (sales_total * commission_pct::DECIMAL(18, 2))::DECIMAL(38, 2) AS commission_at_stored_rate
FROM quarterly
