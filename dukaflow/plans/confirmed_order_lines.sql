-- Lines of orders dated 2018-03-16 in state sale or done, with agent (routed), customer and value.
SELECT o.id AS so_id, o.name AS so_name, o.date_order, o.date_delivery, l.product_id,
       p.default_code AS product_code, p.name AS product_name, l.product_uom_qty::DOUBLE AS qty_ordered,
       a.id AS agent_id, a.name AS agent_name, c.id AS customer_id, c.name AS customer_name,
       a.route_id, a.route_name, l.id AS sol_id, (l.product_uom_qty * l.price_unit)::DOUBLE AS sol_value,
       o.state AS so_state, o.date_order AS date_report
FROM sale_order o
JOIN sale_order_line l ON l.order_id = o.id
JOIN product p ON p.id = l.product_id
JOIN res_partner a ON a.id = o.partner_id AND a.route_id IS NOT NULL
JOIN res_partner c ON c.id = o.customer_id
WHERE o.date_order = DATE '2018-03-16' AND o.state IN ('sale', 'done')
