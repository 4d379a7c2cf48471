-- The backlog alert over the whole delivery-sync feed: one row when more than 400 lines wait.
WITH n AS (
    SELECT COUNT(DISTINCT l.id) AS backlog FROM sale_order_line l JOIN sale_order o ON o.id = l.order_id
    WHERE l.delivery_sync.processed = FALSE
)
SELECT backlog, CAST(400 AS BIGINT) AS threshold FROM n WHERE backlog > 400
