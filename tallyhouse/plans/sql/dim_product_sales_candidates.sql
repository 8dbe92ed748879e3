-- needs: catalog_lines
SELECT * EXCLUDE (product_category_id, unit_price, order_date, line_recorded, order_recorded) FROM catalog_lines
