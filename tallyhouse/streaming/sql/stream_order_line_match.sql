SELECT sales_order_id, product_id, order_qty, modified_date
FROM sales_order_detail AS line
ANTI JOIN sales_order_header AS sale
    ON sale.sales_order_id = line.sales_order_id
    AND sale.modified_date BETWEEN line.modified_date - INTERVAL 168 HOUR AND line.modified_date + INTERVAL 168 HOUR
