-- A day later and 30 days earlier.
SELECT id AS order_id, CAST(date_order + 1 AS DATE) AS next_day, CAST(date_order - 30 AS DATE) AS month_before FROM sale_order
