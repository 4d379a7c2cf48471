-- Lines of orders dated 2018-03-16 in state sale or done, with their value.
SELECT o.id AS order_id, o.name AS order_number, l.id AS line_id,
       CAST(l.product_uom_qty * l.price_unit AS DOUBLE) AS line_value
FROM sale_order o JOIN sale_order_line l ON l.order_id = o.id
WHERE o.date_order = DATE '2018-03-16' AND o.state IN ('sale', 'done')
