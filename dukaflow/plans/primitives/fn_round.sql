-- Base quantity rounded half away from zero to 1 and 2 places.
SELECT id AS line_id, ROUND((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 1)::DOUBLE AS r1,
       ROUND((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 2)::DOUBLE AS r2
FROM purchase_line
