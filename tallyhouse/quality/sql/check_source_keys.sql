WITH ids (table_name, ids) AS (
    SELECT 'department', list(department_id) FROM department
    UNION ALL SELECT 'employee', list(business_entity_id) FROM employee
    UNION ALL SELECT 'person', list(business_entity_id) FROM person
    UNION ALL SELECT 'sales_person', list(business_entity_id) FROM sales_person
    UNION ALL SELECT 'sales_customer', list(customer_id) FROM sales_customer
    UNION ALL SELECT 'sales_order_header', list(sales_order_id) FROM sales_order_header
    UNION ALL SELECT 'product', list(product_id) FROM product
    UNION ALL SELECT 'product_subcategory', list(product_subcategory_id) FROM product_subcategory
),
bad AS (
    SELECT table_name, count(*) AS copies
    FROM (SELECT table_name, unnest(ids) AS id FROM ids)
    GROUP BY table_name, id
    HAVING copies > 1 OR id IS NULL
)
SELECT table_name, count(copies) AS bad_ids, coalesce(sum(copies), 0)::BIGINT AS affected_rows
FROM ids
LEFT JOIN bad USING (table_name)
GROUP BY table_name
