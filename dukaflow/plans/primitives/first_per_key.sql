-- The product with the smallest id per code.
SELECT default_code AS code, MIN(id) AS product_id FROM product GROUP BY default_code
