-- Lines with their order and product; rows missing either side disappear.
SELECT l.id AS line_id, o.name AS order_number, p.default_code AS product_code
FROM sale_order_line l JOIN sale_order o ON o.id = l.order_id JOIN product p ON p.id = l.product_id
