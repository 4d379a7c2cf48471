-- Orders without lines.
SELECT id AS order_id FROM sale_order o WHERE NOT EXISTS (SELECT 1 FROM sale_order_line l WHERE l.order_id = o.id)
