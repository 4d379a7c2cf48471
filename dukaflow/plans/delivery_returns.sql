-- Goods returned on 2018-03-16 with value, reason and the order named in the reference.
WITH r AS (
    SELECT *,
           CASE WHEN strpos(ref, ',') > 0
                 AND regexp_matches(trim(substr(ref, strpos(ref, ',') + 1)), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(substr(ref, strpos(ref, ',') + 1)) AS BIGINT) END AS so_id
    FROM return_line
    WHERE CAST(date AS DATE) = DATE '2018-03-16' AND reason_code IS NOT NULL
)
SELECT o.id AS so_id, o.name AS so_name, a.id AS agent_id, a.name AS agent_name, r.code AS return_no,
       r.product_id, p.default_code AS product_code, p.name AS product_name,
       r.product_returned_quantity::DOUBLE AS product_returned_quantity,
       (r.unit_sale_price * r.product_returned_quantity)::DOUBLE AS product_return_value,
       r.reason_code AS claim_origine, r.create_date AS date_create, DATE '2018-03-16' AS date_report
FROM r
JOIN sale_order o ON o.id = r.so_id
JOIN res_partner a ON a.id = r.partner_id
JOIN product p ON p.id = r.product_id
