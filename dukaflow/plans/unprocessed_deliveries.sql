-- Synced deliveries not yet invoiced.
SELECT o.name AS order_number, l.name AS item, l.delivery_sync.qty::DOUBLE AS qty,
       l.delivery_sync.balance::DOUBLE AS balance, l.delivery_sync.receipt_ref AS receipt_ref,
       l.delivery_sync.date_sync AS date_sync, l.delivery_sync.date_delivery AS date_delivery, l.id AS line_id
FROM sale_order_line l
JOIN sale_order o ON o.id = l.order_id
WHERE l.delivery_sync.processed = FALSE
