-- Quantity and value per product.
SELECT product_id, SUM(product_uom_qty)::DOUBLE AS qty, SUM(product_uom_qty * price_unit)::DOUBLE AS value
FROM sale_order_line GROUP BY product_id
