-- Order lines placed on 2018-03-15, the working day before 2018-03-16.
SELECT o.name AS order_number, o.date_order AS order_date, o.date_delivery AS delivery_date,
       p.default_code AS item_number, p.name AS item_name, l.product_uom_qty::DOUBLE AS qty_ordered,
       a.name AS agent, c.name AS customer, a.route_id, (l.product_uom_qty * l.price_unit)::DOUBLE AS sale_value,
       l.id AS line_id
FROM sale_order o
LEFT JOIN sale_order_line l ON l.order_id = o.id
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN res_partner a ON a.id = o.partner_id
LEFT JOIN res_partner c ON c.id = o.customer_id
WHERE o.date_order = DATE '2018-03-15' AND o.state NOT IN ('draft', 'cancel')
ORDER BY agent NULLS LAST
