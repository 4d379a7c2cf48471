-- Order lines of 2018-03-15 under the farm-input and construction top categories.
SELECT o.date_order AS order_date, o.date_delivery AS delivery_date, a.name AS agent, a.phone,
       c.name AS customer, o.name AS order_number, p.default_code AS product_code, p.name AS item_name,
       l.product_uom_qty::DOUBLE AS qty_ordered, l.price_unit::DOUBLE AS unit_price,
       (l.product_uom_qty * l.price_unit)::DOUBLE AS sale_value, a.route_id, a.route_name, l.id AS line_id
FROM sale_order o
JOIN sale_order_line l ON l.order_id = o.id
JOIN product p ON p.id = l.product_id
JOIN product_category pc ON pc.id = p.categ_id
JOIN product_category par ON par.id = pc.parent_id
LEFT JOIN res_partner a ON a.id = o.partner_id
LEFT JOIN res_partner c ON c.id = o.customer_id
WHERE o.date_order = DATE '2018-03-15' AND o.state NOT IN ('draft', 'cancel')
  AND par.name IN ('Farm Inputs & Equipment', 'Construction Materials and Equipment')
ORDER BY agent NULLS LAST
