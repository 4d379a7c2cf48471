-- Orders with their lines and products, orders without lines kept.
SELECT o.id AS order_id, l.id AS line_id, p.default_code AS product_code
FROM sale_order o LEFT JOIN sale_order_line l ON l.order_id = o.id LEFT JOIN product p ON p.id = l.product_id
