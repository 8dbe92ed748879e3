WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, address_id
    FROM business_entity_address
    JOIN sales_customer ON customer_id = business_entity_id
),
reached (customer_id, relative_id) AS (
    SELECT customer_id, customer_id FROM sales_customer
    UNION
    SELECT reached.customer_id, neighbour.customer_id
    FROM reached
    JOIN addresses AS home ON home.customer_id = relative_id
    JOIN addresses AS neighbour USING (address_id)
),
spending AS (SELECT customer_id AS relative_id, sum(total_due) AS spent FROM sales_order_header GROUP BY ALL)
SELECT
    customer_id,
    min(relative_id) AS household_id,
    count(*) AS household_size,
    coalesce(sum(spent), 0) AS household_total
FROM reached
LEFT JOIN spending USING (relative_id)
GROUP BY ALL
