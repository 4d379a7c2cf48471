-- Ordered and invoiced quantity per product.
WITH o AS (SELECT product_id, SUM(product_uom_qty) AS ordered FROM sale_order_line GROUP BY product_id),
     i AS (SELECT product_id, SUM(quantity) AS invoiced FROM invoice_line GROUP BY product_id)
SELECT p.id AS product_id, o.ordered::DOUBLE AS ordered, i.invoiced::DOUBLE AS invoiced
FROM product p LEFT JOIN o ON o.product_id = p.id LEFT JOIN i ON i.product_id = p.id
