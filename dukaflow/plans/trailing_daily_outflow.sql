-- Outflow from location 12 per product over 2018-02-14..2018-03-16, over 26 working days.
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
SELECT product_id, outflow::DOUBLE AS outflow, ROUND(outflow / 26, 1)::DOUBLE AS rate FROM outflow
