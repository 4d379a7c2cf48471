-- Each order's line value, 0 without lines.
SELECT o.id AS order_id,
       COALESCE((SELECT SUM(l.product_uom_qty * l.price_unit) FROM sale_order_line l WHERE l.order_id = o.id), 0)::DOUBLE AS lines_value
FROM sale_order o
