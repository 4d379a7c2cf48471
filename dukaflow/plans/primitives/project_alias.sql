-- Products with renamed columns and a constant.
SELECT id AS product_id, default_code AS code, name AS product_name, list_price::DOUBLE AS list_price, 'product' AS kind
FROM product
