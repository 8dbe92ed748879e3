WITH quotas AS (
    SELECT business_entity_id, quota_date::DATE AS period_start, sales_quota AS quota
    FROM sales_person_quota_history
    QUALIFY row_number() OVER (PARTITION BY business_entity_id, quota_date::DATE ORDER BY quota_date DESC) = 1
),
periods AS (
    SELECT *, least(lead(period_start) OVER seller, (period_start + INTERVAL 3 MONTH)::DATE) AS period_end
    FROM quotas
    WINDOW seller AS (PARTITION BY business_entity_id ORDER BY period_start)
),
totals AS (
    SELECT
        business_entity_id AS sales_person_id,
        period_start, period_end, quota,
        count(sales_order_id) AS orders,
        coalesce(sum(total_due), 0) AS sales_total
    FROM periods
    LEFT JOIN sales_order_header AS sale
        ON sale.sales_person_id = business_entity_id AND order_date >= period_start AND order_date < period_end
    GROUP BY ALL
)
SELECT *, if(quota > 0, sales_total::DOUBLE / quota::DOUBLE, NULL) AS attainment FROM totals
