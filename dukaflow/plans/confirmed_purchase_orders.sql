-- Live purchase order lines ordered after the start of 2018-03-16.
SELECT l.warehouse, s.name AS supplier, l.order_name AS order_number, l.date_order AS order_date,
       l.date_planned AS delivery_date, p.default_code AS item_number, p.name AS item_name,
       l.product_qty::DOUBLE AS qty_ordered, l.id AS line_id
FROM purchase_line l
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN res_partner s ON s.id = l.supplier_id
WHERE l.state NOT IN ('draft', 'cancel') AND l.date_order > TIMESTAMP '2018-03-16 00:00:00'
