-- Orders with at least one line.
SELECT id AS order_id FROM sale_order WHERE id IN (SELECT order_id FROM sale_order_line)
