-- The partner table in three roles.
SELECT o.id AS order_id, a.name AS agent_name, c.name AS customer_name, s.name AS associate_name
FROM sale_order o LEFT JOIN res_partner a ON a.id = o.partner_id
LEFT JOIN res_partner c ON c.id = o.customer_id LEFT JOIN res_partner s ON s.id = o.associate_id
