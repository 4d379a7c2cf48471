-- Returned against delivered quantity per product, agent and reason in March 2018.
WITH moves AS (
    SELECT DISTINCT id, sale_id, product_id, COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0) AS qty
    FROM stock_move
    WHERE state = 'done' AND sale_id IS NOT NULL
      AND write_date >= TIMESTAMP '2018-03-01' AND write_date < TIMESTAMP '2018-04-01'
), delivered AS (
    SELECT m.product_id, o.partner_id, SUM(m.qty) AS qty FROM moves m LEFT JOIN sale_order o ON o.id = m.sale_id GROUP BY ALL
), returned AS (
    SELECT product_id, partner_id, reason_code, SUM(product_returned_quantity) AS qty
    FROM return_line WHERE date >= TIMESTAMP '2018-03-01' AND date < TIMESTAMP '2018-04-01' GROUP BY ALL
)
SELECT r.product_id, p.default_code AS product_code, r.partner_id AS agent_id, a.name AS agent, r.reason_code,
       r.qty::DOUBLE AS returned_qty, COALESCE(d.qty, 0)::DOUBLE AS delivered_qty,
       r.qty::DOUBLE / NULLIF(d.qty::DOUBLE, 0) AS return_rate
FROM returned r
LEFT JOIN delivered d ON d.product_id = r.product_id AND d.partner_id IS NOT DISTINCT FROM r.partner_id
LEFT JOIN product p ON p.id = r.product_id
LEFT JOIN res_partner a ON a.id = r.partner_id
