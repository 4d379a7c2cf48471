-- Requisition lines of 2018-03-16 with the product's outflow from location 12 over 2018-02-14..2018-03-16.
WITH moves AS (
    SELECT DISTINCT id, product_id, product_qty, uom_factor
    FROM stock_move
    WHERE state = 'done' AND location_id IN (12)
      AND location_dest_id IS NOT NULL AND location_dest_id NOT IN (12)
      AND CAST(write_date AS DATE) BETWEEN DATE '2018-02-14' AND DATE '2018-03-16'
), outflow AS (
    SELECT product_id, SUM(COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0)) AS outflow
    FROM moves GROUP BY product_id
)
SELECT r.product_id, p.default_code AS product_code, p.name AS product_name,
       r.qty_available::DOUBLE AS qty_on_hand,
       ROUND((r.product_qty / NULLIF(r.uom_factor, 0))::DECIMAL(38, 12), 1)::DOUBLE AS qty_ordered,
       ROUND(o.outflow / 26, 1)::DOUBLE AS avg_4_wk_sale,
       DATE '2018-03-16' AS date_report
FROM requisition_line r
JOIN product p ON p.id = r.product_id
JOIN outflow o ON o.product_id = r.product_id
WHERE CAST(r.requisition_date AS DATE) = DATE '2018-03-16'
