-- Every order line with the day of its order.
SELECT o.date_order, l.id AS line_id, l.order_id, l.product_id, l.name, l.product_uom_qty, l.price_unit
FROM sale_order_line l LEFT JOIN sale_order o ON o.id = l.order_id
