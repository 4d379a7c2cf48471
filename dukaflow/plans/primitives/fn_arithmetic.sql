-- Decimal arithmetic; division by a zero factor gives null.
SELECT id AS line_id, (product_qty + 1)::DOUBLE AS plus_one, (product_qty - 1)::DOUBLE AS minus_one,
       (product_qty * uom_factor)::DOUBLE AS times_factor, (product_qty / NULLIF(uom_factor, 0))::DOUBLE AS over_factor
FROM purchase_line
