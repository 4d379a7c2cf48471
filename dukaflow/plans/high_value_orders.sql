-- Lines of draft orders placed on 2018-03-15 with a total above 10000.
SELECT o.date_delivery AS delivery_date, o.name AS order_number, p.default_code AS product_code,
       p.name AS product_name, p.list_price::DOUBLE AS list_price, l.product_uom_qty::DOUBLE AS qty,
       o.amount_total::DOUBLE AS order_total, a.name AS agent, a.phone AS agent_phone,
       c.phone AS customer_phone, s.name AS sales_associate, a.route_name, l.id AS line_id
FROM sale_order o
JOIN sale_order_line l ON l.order_id = o.id
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN res_partner a ON a.id = o.partner_id
LEFT JOIN res_partner c ON c.id = o.customer_id
LEFT JOIN res_partner s ON s.id = o.associate_id
WHERE o.date_order = DATE '2018-03-15' AND o.state = 'draft' AND o.amount_total > 10000
