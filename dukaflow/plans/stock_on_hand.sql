-- All-time balance per product over locations 12 and 61.
WITH moves AS (
    SELECT DISTINCT id, product_id, product_qty, uom_factor, location_id, location_dest_id
    FROM stock_move WHERE state = 'done'
), flows AS (
    SELECT product_id,
           CASE WHEN location_dest_id IN (12, 61) AND location_id IS NOT NULL AND location_id NOT IN (12, 61)
                THEN COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0) END AS inflow,
           CASE WHEN location_id IN (12, 61) AND location_dest_id IS NOT NULL AND location_dest_id NOT IN (12, 61)
                THEN COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0) END AS outflow
    FROM moves
)
SELECT product_id, ROUND(COALESCE(SUM(inflow), 0) - COALESCE(SUM(outflow), 0), 1)::DOUBLE AS qoh
FROM flows WHERE inflow IS NOT NULL OR outflow IS NOT NULL
GROUP BY product_id
