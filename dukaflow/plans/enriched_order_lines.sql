-- Every order line with product, categories and the agent's route and place.
SELECT l.id AS line_id, l.order_id, o.state, o.date_order, o.date_delivery, o.partner_id AS agent_id,
       a.name AS agent_name, l.product_id, p.default_code AS product_code, p.name AS product_name,
       p.list_price::DOUBLE AS list_price, p.weight::DOUBLE AS weight, c.name AS category,
       par.name AS parent_category, a.route_id, a.route_name, a.depot, a.location_name AS location,
       a.latitude, a.longitude, l.product_uom_qty::DOUBLE AS qty, (l.product_uom_qty * l.price_unit)::DOUBLE AS value
FROM sale_order_line l
LEFT JOIN sale_order o ON o.id = l.order_id
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN product_category c ON c.id = p.categ_id
LEFT JOIN product_category par ON par.id = c.parent_id
LEFT JOIN res_partner a ON a.id = o.partner_id
