-- Lines of orders in done or progress due 2018-03-17.
SELECT l.id AS line_id, l.order_id FROM sale_order_line l
JOIN sale_order o ON o.id = l.order_id AND o.state IN ('done', 'progress') AND o.date_delivery = DATE '2018-03-17'
