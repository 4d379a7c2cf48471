-- Requisition lines created since the start of 2018-03-16.
SELECT r.id AS line_id, p.name AS product, r.product_qty::DOUBLE AS qty_ordered,
       r.qty_available::DOUBLE AS qty_on_hand, r.pending_out::DOUBLE AS pending_orders,
       r.qty_to_purchase::DOUBLE AS to_purchase, r.category
FROM requisition_line r
JOIN product p ON p.id = r.product_id
WHERE r.create_date >= TIMESTAMP '2018-03-16 00:00:00'
ORDER BY r.product_id
