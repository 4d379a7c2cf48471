-- Casts to double, integer (toward zero) and date; bad text gives null.
SELECT id AS line_id, product_qty::DOUBLE AS qty_double, CAST(trunc(product_qty) AS INTEGER) AS qty_int,
       CAST(requisition_date AS DATE) AS day, TRY_CAST(category AS INTEGER) AS category_number
FROM requisition_line
