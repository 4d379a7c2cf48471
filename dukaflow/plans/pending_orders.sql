-- Open demand per product from orders in progress due after 2018-03-16.
SELECT p.default_code AS code, p.name AS product_name, par.name AS category, c.name AS sub_category,
       SUM(l.product_uom_qty)::DOUBLE AS qty_pending
FROM sale_order o
JOIN sale_order_line l ON l.order_id = o.id
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN product_category c ON c.id = p.categ_id
LEFT JOIN product_category par ON par.id = c.parent_id
WHERE o.state = 'progress' AND o.date_delivery > DATE '2018-03-16'
GROUP BY ALL
