-- Customers with more than one order.
SELECT customer_id, COUNT(*) AS orders FROM sale_order WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
