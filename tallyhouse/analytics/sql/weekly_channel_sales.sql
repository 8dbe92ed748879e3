-- needs: dim_date
SELECT
    date_year,
    week_of_month AS week_no,
    count(DISTINCT full_date_alternate_key)::INTEGER AS days,
    count(*) FILTER (online_order_flag) AS online_orders,
    count(*) FILTER (NOT online_order_flag) AS offline_orders,
    coalesce(sum(total_due) FILTER (online_order_flag), 0) AS online_total,
    coalesce(sum(total_due) FILTER (NOT online_order_flag), 0) AS offline_total
FROM dim_date
LEFT JOIN sales_order_header ON order_date::DATE = full_date_alternate_key
GROUP BY ALL
