-- One alert row when more than 400 synced deliveries wait to be invoiced.
WITH n AS (
    SELECT COUNT(*) AS backlog FROM sale_order_line l JOIN sale_order o ON o.id = l.order_id
    WHERE l.delivery_sync.processed = FALSE
)
SELECT backlog, CAST(400 AS BIGINT) AS threshold,
       printf('%d synced deliveries are waiting to be invoiced', backlog) AS message
FROM n WHERE backlog > 400
