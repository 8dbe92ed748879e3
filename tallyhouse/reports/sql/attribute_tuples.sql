-- needs: fact_internet_sales
SELECT DISTINCT product_category, product_subcategory, product_name, list_price FROM fact_internet_sales
