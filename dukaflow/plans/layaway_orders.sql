-- Layaway orders in state sale confirmed on 2018-03-16 with the total prepaid.
SELECT o.id AS order_id, o.name AS reference, a.id AS agent_id, a.name AS agent,
       c.id AS customer_id, c.name AS customer, s.name AS sales_person,
       o.date_order AS ordered, o.confirmation_date AS confirmed, o.date_delivery AS delivery_date,
       o.amount_total::DOUBLE AS order_total,
       COALESCE((SELECT SUM(x) FROM UNNEST(o.payments) AS u(x)), 0)::DOUBLE AS prepayments
FROM sale_order o
JOIN res_partner a ON a.id = o.partner_id
JOIN res_partner c ON c.id = o.customer_id
LEFT JOIN res_partner s ON s.id = o.associate_id
WHERE o.islayaway AND o.state = 'sale' AND CAST(o.confirmation_date AS DATE) = DATE '2018-03-16'
  AND EXISTS (SELECT 1 FROM sale_order_line l WHERE l.order_id = o.id)
