-- Last purchase and sale prices of product codes sold on orders confirmed 2018-03-15.
WITH sold AS (
    SELECT DISTINCT l.product_id FROM sale_order_line l JOIN sale_order o ON o.id = l.order_id
    WHERE o.state IN ('progress', 'done') AND CAST(o.confirmation_date AS DATE) = DATE '2018-03-15'
), prods AS (
    SELECT p.*, c.name AS category,
           row_number() OVER (PARTITION BY p.default_code ORDER BY p.id) AS rn
    FROM product p JOIN product_category c ON c.id = p.categ_id
    WHERE p.active AND p.sale_ok AND p.id IN (SELECT product_id FROM sold)
), ranked AS (
    SELECT i.*, row_number() OVER (PARTITION BY i.product_id, i.type
                                   ORDER BY i.create_date DESC NULLS FIRST, i.id DESC) AS rn
    FROM invoice_line i
    WHERE i.type IN ('in_invoice', 'out_invoice') AND i.state IN ('open', 'paid')
)
SELECT p.id AS product_id, p.default_code AS code, p.name AS product_name, p.category,
       p.list_price::DOUBLE AS sale_price, p.standard_price::DOUBLE AS cost_price,
       COALESCE(b.price_unit, 0)::DOUBLE AS purchase_price_total,
       COALESCE(ROUND(b.price_unit * b.uom_factor, 2), 0)::DOUBLE AS purchase_price_unit,
       b.date_invoice AS purchase_date, COALESCE(b.uom_name, '-') AS purchase_uom,
       COALESCE(s.price_unit, 0)::DOUBLE AS sale_price_total,
       COALESCE(ROUND(s.price_unit * s.uom_factor, 2), 0)::DOUBLE AS sale_price_unit,
       s.date_invoice AS sale_date, COALESCE(s.uom_name, '-') AS sale_uom
FROM prods p
LEFT JOIN ranked b ON b.product_id = p.id AND b.type = 'in_invoice' AND b.rn = 1
LEFT JOIN ranked s ON s.product_id = p.id AND s.type = 'out_invoice' AND s.rn = 1
WHERE p.rn = 1
ORDER BY code NULLS LAST
