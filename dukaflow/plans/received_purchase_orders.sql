-- Purchase order lines dated 2018-03-16 with each completed receipt move.
WITH moves AS (
    SELECT DISTINCT id, purchase_line_id, product_qty FROM stock_move WHERE state = 'done'
)
SELECT l.warehouse, s.name AS supplier, l.order_name AS order_number, l.date_order AS order_date,
       l.date_planned AS delivery_date, p.default_code AS item_number, p.name AS item_name,
       l.product_qty::DOUBLE AS qty_ordered, m.product_qty::DOUBLE AS qty_received, m.id AS move_id
FROM purchase_line l
JOIN moves m ON m.purchase_line_id = l.id
LEFT JOIN product p ON p.id = l.product_id
LEFT JOIN res_partner s ON s.id = l.supplier_id
WHERE l.state NOT IN ('draft', 'cancel') AND CAST(l.date_order AS DATE) = DATE '2018-03-16'
