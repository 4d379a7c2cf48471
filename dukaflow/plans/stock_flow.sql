-- Base quantity into and out of location 12 per product and day.
WITH moves AS (
    SELECT DISTINCT id, product_id, product_qty, uom_factor, location_id, location_dest_id, write_date
    FROM stock_move WHERE state = 'done'
), flows AS (
    SELECT product_id, CAST(write_date AS DATE) AS day,
           CASE WHEN location_dest_id IN (12) AND location_id IS NOT NULL AND location_id NOT IN (12)
                THEN COALESCE(product_qty / NULLIF(uom_factor, 0), 0) END AS inflow,
           CASE WHEN location_id IN (12) AND location_dest_id IS NOT NULL AND location_dest_id NOT IN (12)
                THEN COALESCE(product_qty / NULLIF(uom_factor, 0), 0) END AS outflow
    FROM moves
)
SELECT product_id, day, COALESCE(SUM(inflow), 0)::DOUBLE AS inflow, COALESCE(SUM(outflow), 0)::DOUBLE AS outflow
FROM flows WHERE inflow IS NOT NULL OR outflow IS NOT NULL
GROUP BY product_id, day
