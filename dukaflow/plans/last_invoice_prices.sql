-- Latest open or paid invoice line per active saleable product and invoice type.
WITH ranked AS (
    SELECT i.*, row_number() OVER (PARTITION BY i.product_id, i.type
                                   ORDER BY i.create_date DESC NULLS FIRST, i.id DESC) AS rn
    FROM invoice_line i
    JOIN product p ON p.id = i.product_id AND p.active AND p.sale_ok
    WHERE i.type IN ('in_invoice', 'out_invoice') AND i.state IN ('open', 'paid')
)
SELECT product_id, type, id AS line_id, price_unit::DOUBLE AS price_unit,
       ROUND(price_unit * uom_factor, 2)::DOUBLE AS base_price, uom_name, date_invoice, create_date
FROM ranked WHERE rn = 1
