WITH yearly AS (
    SELECT
        year(order_date)::INTEGER AS order_year,
        sales_person_id, territory_id,
        coalesce(sum(total_due), 0) AS sales_total
    FROM sales_order_header
    JOIN sales_person ON business_entity_id = sales_person_id
    GROUP BY ALL
)
SELECT
    this.*,
    rank() OVER (PARTITION BY this.order_year ORDER BY this.sales_total DESC) AS company_rank,
    rank() OVER (PARTITION BY this.order_year, this.territory_id ORDER BY this.sales_total DESC) AS territory_rank,
    (this.sales_total - earlier.sales_total)::DOUBLE / earlier.sales_total::DOUBLE AS growth
FROM yearly AS this
LEFT JOIN yearly AS earlier
    ON earlier.sales_person_id = this.sales_person_id
    AND earlier.order_year = this.order_year - 1
    AND earlier.sales_total > 0
