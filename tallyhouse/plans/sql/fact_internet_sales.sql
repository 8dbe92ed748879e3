-- needs: fact_internet_sales_candidates
SELECT *
FROM fact_internet_sales_candidates
WHERE coalesce(length(rtrim(product_name, ' ')), 0) <= 50
    AND greatest(0, length(rtrim(product_category, ' ')), length(rtrim(product_subcategory, ' '))) <= 50
