-- Dispatch load for orders in state sale due 2018-03-17.
SELECT o.name AS order_number, o.date_order AS order_date, o.confirmation_date AS confirm_date,
       o.date_delivery AS delivery_date, p.default_code AS item_number, p.name AS item_name,
       SUM(COALESCE(l.product_uom_qty, 0))::DOUBLE AS qty_ordered, a.name AS agent, c.name AS customer,
       a.route_id, SUM(COALESCE(l.product_uom_qty * l.price_unit, 0))::DOUBLE AS sale_value,
       pc.name AS category, par.name AS sub_category, SUM(COALESCE(p.weight, 0))::DOUBLE AS weight,
       a.route_name AS route, a.latitude, a.longitude, a.depot, o.partner_id AS agent_id, a.location_name AS location
FROM sale_order o
LEFT JOIN sale_order_line l ON l.order_id = o.id
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN product_category pc ON pc.id = p.categ_id
LEFT JOIN product_category par ON par.id = pc.parent_id
LEFT JOIN res_partner a ON a.id = o.partner_id
LEFT JOIN res_partner c ON c.id = o.customer_id
WHERE o.state = 'sale' AND o.date_delivery = DATE '2018-03-17'
GROUP BY o.id, l.product_id, o.name, o.date_order, o.confirmation_date, o.date_delivery, p.default_code, p.name,
         a.name, c.name, a.route_id, pc.name, par.name, a.route_name, a.latitude, a.longitude, a.depot,
         o.partner_id, a.location_name
