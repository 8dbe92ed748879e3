WITH ids (table_name, ids) AS (
    SELECT 'department', list(department_id) FROM department
    UNION ALL SELECT 'employee', list(business_entity_id) FROM employee
    UNION ALL SELECT 'employee_department_history', list(business_entity_id) FROM employee_department_history
    UNION ALL SELECT 'person', list(business_entity_id) FROM person
    UNION ALL SELECT 'email_address', list(business_entity_id) FROM (SELECT *, unnest(email_addresses) FROM person)
    UNION ALL SELECT 'person_phone', list(business_entity_id) FROM (SELECT *, unnest(phone_numbers) FROM person)
    UNION ALL SELECT 'business_entity_address', list(business_entity_id) FROM business_entity_address
    UNION ALL SELECT 'sales_person', list(business_entity_id) FROM sales_person
    UNION ALL SELECT 'sales_person_quota_history', list(business_entity_id) FROM sales_person_quota_history
    UNION ALL SELECT 'sales_customer', list(customer_id) FROM sales_customer
    UNION ALL SELECT 'sales_order_header', list(sales_order_id) FROM sales_order_header
    UNION ALL SELECT 'sales_order_detail', list(sales_order_id) FROM sales_order_detail
    UNION ALL SELECT 'product', list(product_id) FROM product
    UNION ALL SELECT 'product_subcategory', list(product_subcategory_id) FROM product_subcategory
    UNION ALL SELECT 'product_category', list(product_category_id)
        FROM (SELECT DISTINCT product_category_id, category_name FROM product_subcategory)
)
SELECT table_name, coalesce(len(ids), 0) AS row_count, coalesce(len(list_distinct(ids)), 0) AS distinct_ids FROM ids
