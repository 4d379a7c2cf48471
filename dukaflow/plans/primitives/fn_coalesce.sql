-- Code, else name, else a dash.
SELECT id AS product_id, COALESCE(default_code, name, '-') AS label FROM product
