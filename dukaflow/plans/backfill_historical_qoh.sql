-- historical_qoh for every day x from 2018-03-01 to 2018-03-31, each over its own window x-30..x.
WITH days AS (
    SELECT CAST(range AS DATE) AS x FROM range(TIMESTAMP '2018-03-01', TIMESTAMP '2018-04-01', INTERVAL 1 DAY)
), moves AS (
    SELECT DISTINCT id, product_id, product_qty, uom_factor, CAST(write_date AS DATE) AS day
    FROM stock_move
    WHERE state = 'done' AND location_id IN (12)
      AND location_dest_id IS NOT NULL AND location_dest_id NOT IN (12)
), outflow AS (
    SELECT d.x, m.product_id,
           SUM(COALESCE((m.product_qty / NULLIF(m.uom_factor, 0))::DECIMAL(38, 12), 0)) AS outflow
    FROM days d JOIN moves m ON m.day BETWEEN d.x - INTERVAL 30 DAY AND d.x
    GROUP BY ALL
)
SELECT r.product_id, p.default_code AS product_code, p.name AS product_name,
       r.qty_available::DOUBLE AS qty_on_hand,
       ROUND((r.product_qty / NULLIF(r.uom_factor, 0))::DECIMAL(38, 12), 1)::DOUBLE AS qty_ordered,
       ROUND(o.outflow / 26, 1)::DOUBLE AS avg_4_wk_sale,
       o.x AS date_report
FROM requisition_line r
JOIN product p ON p.id = r.product_id
JOIN outflow o ON o.product_id = r.product_id AND o.x = CAST(r.requisition_date AS DATE)
