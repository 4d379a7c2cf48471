-- Day name and Monday-based day number.
SELECT id AS order_id, upper(dayname(date_order)) AS day_name, CAST(isodow(date_order) - 1 AS INTEGER) AS weekday FROM sale_order
