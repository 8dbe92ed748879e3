WITH online AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sales_order_header
    WHERE online_order_flag
),
cells AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, date_trunc('month', order_date))::INTEGER AS months_since,
        count(DISTINCT customer_id) AS customers,
        count(*) AS orders,
        coalesce(sum(total_due), 0) AS total_due
    FROM online
    GROUP BY ALL
)
SELECT cells.*, cells.customers / opening.customers AS retention
FROM cells
JOIN cells AS opening ON opening.cohort_month = cells.cohort_month AND opening.months_since = 0
