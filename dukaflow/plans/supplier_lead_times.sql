-- Days from each purchase line to its last receipt, per supplier and product.
WITH lead AS (
    SELECT l.supplier_id, l.product_id, m.last_move IS NOT NULL OR m.id IS NOT NULL AS received,
           date_diff('day', CAST(l.create_date AS DATE), CAST(m.last_move AS DATE)) AS days
    FROM purchase_line l
    LEFT JOIN (SELECT purchase_line_id AS id, MAX(write_date) AS last_move
               FROM stock_move WHERE state = 'done' GROUP BY 1) m ON m.id = l.id
    WHERE l.state NOT IN ('draft', 'cancel')
), times AS (
    SELECT supplier_id, product_id, COUNT(*) AS lines, COUNT(*) FILTER (received) AS received_lines,
           AVG(days) AS avg_days, CAST(quantile_disc(days, 0.9) AS INTEGER) AS p90_days
    FROM lead GROUP BY 1, 2
)
SELECT t.supplier_id, s.name AS supplier, t.product_id, p.default_code AS product_code,
       t.lines, t.received_lines, t.avg_days, t.p90_days
FROM times t
LEFT JOIN res_partner s ON s.id = t.supplier_id
LEFT JOIN product p ON p.id = t.product_id
