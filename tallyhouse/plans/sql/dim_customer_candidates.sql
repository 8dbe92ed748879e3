WITH emails AS (SELECT business_entity_id, unnest(email_addresses) AS customer_email_address FROM person),
phones AS (SELECT business_entity_id, unnest(phone_numbers) AS phone_number FROM person)
SELECT
    customer_id,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
    territory_id,
    NULL::BIGINT AS sales_person_id,
    account_number, sales_order_id,
    total_due::DECIMAL(18, 2) AS total_due,
    address_id, customer_email_address, phone_number
FROM sales_order_header
JOIN sales_customer USING (customer_id)
JOIN person ON business_entity_id = customer_id
JOIN business_entity_address USING (business_entity_id)
JOIN emails USING (business_entity_id)
JOIN phones USING (business_entity_id)
