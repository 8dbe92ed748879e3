WITH delays (table_name, delay_days) AS (
    SELECT 'sales_order_header', modified_date::DATE - order_date::DATE FROM sales_order_header
    UNION ALL SELECT 'sales_order_detail', line.modified_date::DATE - order_date::DATE
        FROM sales_order_detail AS line JOIN sales_order_header USING (sales_order_id)
    UNION ALL SELECT 'sales_person_quota_history', modified_date::DATE - quota_date::DATE
        FROM sales_person_quota_history
    UNION ALL SELECT 'employee_department_history', modified_date::DATE - coalesce(end_date, start_date)
        FROM employee_department_history
)
SELECT DISTINCT
    table_name,
    delay_days::INTEGER AS delay_days,
    count(*) OVER (PARTITION BY table_name, delay_days) AS row_count,
    cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS share_recorded
FROM delays
