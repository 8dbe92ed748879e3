SELECT
    business_entity_id AS sales_person_id,
    sales_quota::DECIMAL(18, 2) AS quota,
    quota_date::DATE AS quota_date,
    commission_pct::DECIMAL(18, 2) AS commission_pct,
    sales_last_year::DECIMAL(18, 2) AS sales_last_year,
    (
        SELECT sum(total_due) FROM sales_order_header AS sale WHERE sale.sales_person_id = seller.business_entity_id
    )::DECIMAL(18, 2) AS current_total_sales
FROM sales_person AS seller
LEFT JOIN sales_person_quota_history USING (business_entity_id)
