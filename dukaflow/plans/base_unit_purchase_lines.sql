-- Every purchase line with its quantity in the product's base unit.
SELECT id AS line_id, order_id, product_id, uom_name, uom_factor, product_qty,
       (product_qty / NULLIF(uom_factor, 0))::DOUBLE AS base_qty
FROM purchase_line
