-- needs: dim_product_sales_candidates
SELECT *
FROM dim_product_sales_candidates
QUALIFY count(*) OVER (PARTITION BY product_id, sales_order_id) = 1
    AND coalesce(length(rtrim(product_name, ' ')), 0) <= 100
    AND greatest(0, length(rtrim(product_subcategory, ' ')), length(rtrim(product_category, ' '))) <= 255
