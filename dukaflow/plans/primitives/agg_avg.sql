-- Mean stock shown per product, nulls ignored.
SELECT product_id, ROUND(AVG(qty_available)::DECIMAL(38, 10), 4)::DOUBLE AS avg_qoh FROM requisition_line GROUP BY product_id
