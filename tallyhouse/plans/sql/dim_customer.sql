-- needs: dim_customer_candidates
SELECT *
FROM dim_customer_candidates
QUALIFY count(*) OVER (PARTITION BY customer_id, sales_order_id, address_id) = 1
    AND length(rtrim(customer_name, ' ')) <= 50
    AND coalesce(length(rtrim(account_number, ' ')), 0) <= 40
    AND greatest(0, length(rtrim(customer_email_address, ' ')), length(rtrim(phone_number, ' '))) <= 50
