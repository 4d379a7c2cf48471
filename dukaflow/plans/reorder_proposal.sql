-- What to buy now per product under a reorder rule, for locations 12 and 61 on 2018-03-16.
WITH moves AS (
    SELECT DISTINCT id, product_id, state, COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0) AS qty,
           location_dest_id IN (12, 61) AS inward
    FROM stock_move
    WHERE (location_id IN (12, 61)) <> (location_dest_id IN (12, 61))
), rules AS (
    SELECT id, default_code, reorder_min AS low, reorder_max AS high,
           COALESCE((SELECT ROUND(SUM(CASE WHEN inward THEN qty ELSE -qty END), 1)
                     FROM moves m WHERE m.product_id = p.id AND state = 'done'), 0) AS on_hand,
           COALESCE((SELECT ROUND(SUM(qty), 1)
                     FROM moves m WHERE m.product_id = p.id AND inward AND state IN ('assigned', 'waiting')), 0) AS incoming,
           COALESCE((SELECT SUM(l.product_uom_qty) FROM sale_order_line l JOIN sale_order o ON o.id = l.order_id
                     WHERE l.product_id = p.id AND o.state = 'progress'
                       AND o.date_order < DATE '2018-03-16' AND o.date_delivery > DATE '2018-03-16'), 0) AS pending,
           COALESCE((SELECT SUM(i.quantity) FROM invoice_line i
                     WHERE i.product_id = p.id AND i.state <> 'cancel' AND i.number LIKE 'SAJ%'
                       AND i.date_invoice BETWEEN DATE '2018-02-14' AND DATE '2018-03-16'
                       AND dayofweek(i.date_invoice) <> 0), 0) AS sold
    FROM product p WHERE reorder_active AND can_stock
)
SELECT id AS product_id, default_code AS code, on_hand::DOUBLE AS on_hand, incoming::DOUBLE AS incoming,
       pending::DOUBLE AS pending, (on_hand + incoming - pending)::DOUBLE AS forecast,
       CASE WHEN low IS NULL OR high IS NULL THEN NULL
            WHEN on_hand + incoming - pending < low THEN GREATEST(low, high) - (on_hand + incoming - pending)
            ELSE 0 END::DOUBLE AS order_qty,
       sold::DOUBLE / 26 AS daily_sales
FROM rules
