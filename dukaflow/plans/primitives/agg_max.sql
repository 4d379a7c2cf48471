-- Latest purchase order date per product.
SELECT product_id, MAX(date_order) AS last_ordered FROM purchase_line GROUP BY product_id
