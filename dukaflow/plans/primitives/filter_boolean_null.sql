-- IS TRUE, equals FALSE and IS NULL on the delivery sync flag.
SELECT id AS line_id, delivery_sync.processed IS TRUE AS is_true,
       COALESCE(delivery_sync.processed = FALSE, FALSE) AS is_false, delivery_sync.processed IS NULL AS is_null
FROM sale_order_line
