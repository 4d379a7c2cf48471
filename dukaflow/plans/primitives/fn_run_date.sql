-- The run date as a column.
SELECT id AS order_id, DATE '2018-03-16' AS date_report FROM sale_order
