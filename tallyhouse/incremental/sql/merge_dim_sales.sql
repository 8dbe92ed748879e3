-- needs: dim_sales
WITH earlier AS (
    SELECT
        business_entity_id AS sales_person_id,
        sales_quota::DECIMAL(18, 2) AS quota,
        quota_date::DATE AS quota_date,
        commission_pct::DECIMAL(18, 2) AS commission_pct,
        sales_last_year::DECIMAL(18, 2) AS sales_last_year,
        (
            SELECT sum(total_due)
            FROM sales_order_header AS sale
            WHERE sale.sales_person_id = business_entity_id AND year(sale.modified_date) < 2014
        )::DECIMAL(18, 2) AS current_total_sales
    FROM sales_person
    JOIN sales_person_quota_history USING (business_entity_id)
    WHERE year(modified_date) < 2014
    QUALIFY count(*) OVER (PARTITION BY business_entity_id, quota_date::DATE) = 1
)
SELECT *, 'inserted' AS change_type FROM dim_sales ANTI JOIN earlier USING (sales_person_id, quota_date)
UNION ALL SELECT *, 'deleted' FROM earlier ANTI JOIN dim_sales USING (sales_person_id, quota_date)
UNION ALL SELECT *, 'unchanged' FROM (FROM dim_sales INTERSECT FROM earlier)
UNION ALL
SELECT *, 'updated' FROM (FROM dim_sales EXCEPT FROM earlier) SEMI JOIN earlier USING (sales_person_id, quota_date)
