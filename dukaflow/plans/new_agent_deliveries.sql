-- Lines due 2018-03-17 for agents with at most three orders ever.
WITH few AS (
    SELECT partner_id FROM sale_order WHERE partner_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) <= 3
)
SELECT o.date_order, o.date_delivery, a.name AS agent, a.phone AS agent_phone, s.name AS salesperson,
       o.name AS order_number, l.name AS line_name, l.product_uom_qty::DOUBLE AS qty,
       l.price_unit::DOUBLE AS unit_price, (l.product_uom_qty * l.price_unit)::DOUBLE AS total,
       a.route_name, l.id AS line_id
FROM sale_order o
JOIN few f ON f.partner_id = o.partner_id
JOIN sale_order_line l ON l.order_id = o.id
LEFT JOIN res_partner a ON a.id = o.partner_id
LEFT JOIN res_partner s ON s.id = a.associate_id
WHERE o.date_delivery = DATE '2018-03-17'
