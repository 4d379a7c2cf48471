-- Routing lines for 2018-03-16: institutions due 2018-03-19, vendors and TBCs due 2018-03-17.
WITH tags AS (
    SELECT DISTINCT id AS partner_id, UNNEST(tags) AS tag FROM res_partner
), tagged AS (
    SELECT o.*, t.tag FROM sale_order o JOIN tags t ON t.partner_id = o.partner_id
    WHERE o.state IN ('done', 'sale')
      AND ((t.tag = 'Institution' AND o.date_delivery = DATE '2018-03-19')
        OR (t.tag IN ('Vendor', 'TBCs') AND o.date_delivery = DATE '2018-03-17'))
)
SELECT o.date_delivery, o.partner_id AS agent_id, a.name AS agent, a.location_name AS location,
       l.product_uom_qty::DOUBLE AS qty, p.default_code AS product_code, l.name AS line_name,
       p.weight::DOUBLE AS weight, o.tag AS agent_category, a.phone, a.latitude, a.longitude,
       o.name AS order_number, a.route_name, pc.name AS product_category
FROM tagged o
LEFT JOIN sale_order_line l ON l.order_id = o.id
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN product_category pc ON pc.id = p.categ_id
LEFT JOIN res_partner a ON a.id = o.partner_id
ORDER BY o.tag <> 'Institution'
