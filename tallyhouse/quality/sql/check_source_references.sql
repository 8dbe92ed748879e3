WITH missing (child_table, child_column, parent_table, missing_id) AS (
    SELECT 'employee', 'business_entity_id', 'person', business_entity_id
    FROM employee WHERE business_entity_id NOT IN (SELECT business_entity_id FROM person)
    UNION ALL
    SELECT 'employee_department_history', 'business_entity_id', 'employee', business_entity_id
    FROM employee_department_history WHERE business_entity_id NOT IN (SELECT business_entity_id FROM employee)
    UNION ALL
    SELECT 'employee_department_history', 'department_id', 'department', department_id
    FROM employee_department_history WHERE department_id NOT IN (SELECT department_id FROM department)
    UNION ALL
    SELECT 'sales_person', 'business_entity_id', 'employee', business_entity_id
    FROM sales_person WHERE business_entity_id NOT IN (SELECT business_entity_id FROM employee)
    UNION ALL
    SELECT 'sales_person_quota_history', 'business_entity_id', 'sales_person', business_entity_id
    FROM sales_person_quota_history WHERE business_entity_id NOT IN (SELECT business_entity_id FROM sales_person)
    UNION ALL
    SELECT 'sales_order_header', 'customer_id', 'sales_customer', customer_id
    FROM sales_order_header WHERE customer_id NOT IN (SELECT customer_id FROM sales_customer)
    UNION ALL
    SELECT 'sales_order_header', 'sales_person_id', 'sales_person', sales_person_id
    FROM sales_order_header WHERE sales_person_id NOT IN (SELECT business_entity_id FROM sales_person)
    UNION ALL
    SELECT 'sales_order_detail', 'sales_order_id', 'sales_order_header', sales_order_id
    FROM sales_order_detail WHERE sales_order_id NOT IN (SELECT sales_order_id FROM sales_order_header)
    UNION ALL
    SELECT 'sales_order_detail', 'product_id', 'product', product_id
    FROM sales_order_detail WHERE product_id NOT IN (SELECT product_id FROM product)
    UNION ALL
    SELECT 'product', 'product_subcategory_id', 'product_subcategory', product_subcategory_id
    FROM product WHERE product_subcategory_id NOT IN (SELECT product_subcategory_id FROM product_subcategory)
)
SELECT *, count(*) AS child_rows FROM missing WHERE missing_id IS NOT NULL GROUP BY ALL
