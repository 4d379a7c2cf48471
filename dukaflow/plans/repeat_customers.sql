-- Lines of customers with more than one order confirmed on 2018-03-16.
WITH day_orders AS (
    SELECT * FROM sale_order WHERE CAST(confirmation_date AS DATE) = DATE '2018-03-16'
), repeaters AS (
    SELECT customer_id FROM day_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
)
SELECT c.name AS customer, c.phone AS customer_phone, a.name AS agent, a.phone AS agent_phone,
       s.name AS associate, o.name AS order_number, p.default_code AS product_code, p.name AS product_name,
       p.list_price::DOUBLE AS list_price, l.product_uom_qty::DOUBLE AS qty, o.amount_total::DOUBLE AS order_total,
       o.date_order, o.date_delivery, l.id AS line_id
FROM day_orders o
JOIN repeaters r ON r.customer_id = o.customer_id
JOIN sale_order_line l ON l.order_id = o.id
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN res_partner c ON c.id = o.customer_id
LEFT JOIN res_partner a ON a.id = o.partner_id
LEFT JOIN res_partner s ON s.id = a.associate_id
ORDER BY o.customer_id
