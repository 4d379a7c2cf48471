-- Orders of March 2018 above 10000 that are not cancelled.
SELECT id AS order_id, name, amount_total::DOUBLE AS amount_total, state FROM sale_order
WHERE amount_total > 10000 AND state <> 'cancel' AND date_order >= DATE '2018-03-01' AND date_order < DATE '2018-04-01'
