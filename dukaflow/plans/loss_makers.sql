-- Active saleable products whose latest supplier-invoice unit cost exceeds list price.
WITH prods AS (
    SELECT p.*, c.name AS category FROM product p JOIN product_category c ON c.id = p.categ_id
    WHERE p.active AND p.sale_ok
), ranked AS (
    SELECT i.*, row_number() OVER (PARTITION BY i.product_id
                                   ORDER BY i.create_date DESC NULLS FIRST, i.id DESC) AS rn
    FROM invoice_line i
    WHERE i.type = 'in_invoice' AND i.state IN ('open', 'paid')
)
SELECT p.id AS product_id, p.default_code AS code, COALESCE(p.name, '-') AS product_name, p.category,
       p.list_price::DOUBLE AS sale_price, p.standard_price::DOUBLE AS cost_price,
       r.price_unit::DOUBLE AS last_price_total, ROUND(r.price_unit * r.uom_factor, 2)::DOUBLE AS last_price_unit,
       COALESCE(r.uom_name, '-') AS invoice_uom
FROM prods p JOIN ranked r ON r.product_id = p.id AND r.rn = 1
WHERE r.price_unit * r.uom_factor > p.list_price
