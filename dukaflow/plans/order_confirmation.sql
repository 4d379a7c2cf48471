-- Draft orders of 2018-03-16 (a Friday, so its own day) moving to sale in the nightly run.
SELECT id AS order_id, name AS order_number, date_order, partner_id, customer_id,
       amount_total::DOUBLE AS amount_total, state AS state_before, 'sale' AS state_after,
       DATE '2018-03-16' AS run_day
FROM sale_order
WHERE date_order = DATE '2018-03-16' AND state = 'draft'
