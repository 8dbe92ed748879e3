WITH amounts (source_column, amounts) AS (
    SELECT 'sales_person.commission_pct', list(commission_pct) FROM sales_person
    UNION ALL SELECT 'sales_person.sales_last_year', list(sales_last_year) FROM sales_person
    UNION ALL SELECT 'sales_person_quota_history.sales_quota', list(sales_quota) FROM sales_person_quota_history
    UNION ALL SELECT 'sales_order_header.total_due', list(total_due) FROM sales_order_header
    UNION ALL SELECT 'product.list_price', list(list_price) FROM product
),
changes AS (
    SELECT source_column, amount::DECIMAL(30, 2) - amount AS change
    FROM (SELECT source_column, unnest(coalesce(amounts, [NULL])) AS amount FROM amounts)
)
SELECT
    source_column,
    count(change) AS filled_values,
    count(*) FILTER (change <> 0) AS changed_values,
    coalesce(sum(change), 0) AS net_change,
    coalesce(sum(abs(change)), 0) AS absolute_change
FROM changes
GROUP BY ALL
