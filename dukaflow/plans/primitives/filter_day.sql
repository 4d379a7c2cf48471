-- Orders confirmed on 2018-03-16.
SELECT id AS order_id, confirmation_date FROM sale_order WHERE CAST(confirmation_date AS DATE) = DATE '2018-03-16'
