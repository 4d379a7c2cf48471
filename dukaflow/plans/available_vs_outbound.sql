-- Stock on 2018-03-16's requisitions plus that day's receipts into location 12, against demand due 2018-03-17.
WITH req AS (
    SELECT product_id, AVG(qty_available) AS qoh_avg
    FROM requisition_line WHERE CAST(requisition_date AS DATE) = DATE '2018-03-16'
    GROUP BY product_id
), moves AS (
    SELECT DISTINCT id, product_id, product_qty, uom_factor
    FROM stock_move
    WHERE state = 'done' AND CAST(scheduled_date AS DATE) = DATE '2018-03-16'
      AND location_dest_id IN (12) AND location_id IS NOT NULL AND location_id NOT IN (12)
), inbound AS (
    SELECT product_id, SUM(COALESCE(product_qty / NULLIF(uom_factor, 0), 0)) AS inbound
    FROM moves GROUP BY product_id
), outbound AS (
    SELECT l.product_id, SUM(l.product_uom_qty) AS outbound
    FROM sale_order_line l JOIN sale_order o ON o.id = l.order_id
    WHERE o.state IN ('done', 'progress') AND o.date_delivery = DATE '2018-03-17'
    GROUP BY l.product_id
)
SELECT r.product_id, p.default_code AS product_code, p.name AS product_name,
       ROUND(COALESCE(r.qoh_avg, 0)::DECIMAL(38, 10), 2)::DOUBLE AS qoh,
       ROUND(COALESCE(i.inbound, 0)::DECIMAL(38, 12), 2)::DOUBLE AS qty_inbound,
       ROUND((COALESCE(r.qoh_avg, 0) + COALESCE(i.inbound, 0))::DECIMAL(38, 10), 2)::DOUBLE AS qty_available,
       ROUND(COALESCE(o.outbound, 0), 2)::DOUBLE AS qty_outbound,
       DATE '2018-03-17' AS date_delivery, DATE '2018-03-16' AS date_report
FROM req r
JOIN product p ON p.id = r.product_id
LEFT JOIN inbound i ON i.product_id = r.product_id
LEFT JOIN outbound o ON o.product_id = r.product_id
