-- needs: catalog_lines
WITH valid_in_batch AS (
    SELECT
        * EXCLUDE (product_category_id, unit_price, order_date, line_recorded, order_recorded),
        CASE WHEN year(line_recorded) < 2013 THEN 1 WHEN year(line_recorded) = 2013 THEN 2 ELSE 3 END AS batch_no
    FROM catalog_lines
    QUALIFY count(*) OVER (PARTITION BY product_id, sales_order_id, batch_no) = 1
        AND coalesce(length(rtrim(product_name, ' ')), 0) <= 100
        AND greatest(0, length(rtrim(product_subcategory, ' ')), length(rtrim(product_category, ' '))) <= 255
)
SELECT * FROM valid_in_batch QUALIFY batch_no = min(batch_no) OVER (PARTITION BY product_id, sales_order_id)
