-- ISO text of the order day and back.
SELECT id AS order_id, strftime(date_order, '%Y-%m-%d') AS day_text, date_order AS day FROM sale_order
