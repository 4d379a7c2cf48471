-- Lines per order, carrying the order's name and state.
SELECT o.id AS order_id, o.name, o.state, COUNT(*) AS lines FROM sale_order o JOIN sale_order_line l ON l.order_id = o.id
GROUP BY o.id, o.name, o.state
