-- Number of synced, unprocessed lines.
SELECT COUNT(*) AS rows FROM sale_order_line WHERE delivery_sync.processed = FALSE
