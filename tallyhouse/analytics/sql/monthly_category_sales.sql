-- needs: catalog_lines
WITH monthly AS (
    SELECT
        product_category_id,
        date_trunc('month', order_date)::DATE AS order_month,
        sum(order_qty)::BIGINT AS quantity,
        coalesce(sum(order_qty * unit_price), 0) AS revenue
    FROM catalog_lines
    GROUP BY ALL
)
SELECT
    this.*,
    sum(other.revenue) FILTER (year(other.order_month) = year(this.order_month)) AS year_to_date,
    sum(other.revenue) FILTER (other.order_month = this.order_month - INTERVAL 1 YEAR) AS prior_year_revenue
FROM monthly AS this
JOIN monthly AS other ON other.product_category_id = this.product_category_id AND other.order_month <= this.order_month
GROUP BY ALL
