-- Partners of every order as agent and as customer.
SELECT id AS order_id, partner_id AS partner, 'agent' AS role FROM sale_order
UNION ALL SELECT id AS order_id, customer_id AS partner, 'customer' AS role FROM sale_order
