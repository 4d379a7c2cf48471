-- Products by code and name, nulls last.
SELECT id AS product_id, default_code AS code, name FROM product ORDER BY code NULLS LAST, name NULLS LAST, id
