-- Ordered, delivered, returned and invoiced quantity per order and product.
WITH moves AS (
    SELECT DISTINCT id, sale_id, product_id, product_qty, uom_factor FROM stock_move WHERE state = 'done'
), ordered AS (
    SELECT order_id, product_id, SUM(product_uom_qty) AS qty FROM sale_order_line GROUP BY ALL
), delivered AS (
    SELECT sale_id AS order_id, product_id, SUM(COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0)) AS qty
    FROM moves GROUP BY ALL
), returned AS (
    SELECT TRY_CAST(regexp_extract(ref, '^[^,]*, *([+-]?[0-9]+) *$', 1) AS BIGINT) AS order_id, product_id,
           SUM(product_returned_quantity) AS qty
    FROM return_line GROUP BY ALL
), invoiced AS (
    SELECT l.order_id, i.product_id,
           SUM(COALESCE((i.quantity / NULLIF(i.uom_factor, 0))::DECIMAL(38, 12), 0)
               * CASE i.type WHEN 'out_refund' THEN -1 ELSE 1 END) AS qty
    FROM invoice_line i JOIN sale_order_line l ON l.id = i.sale_line_ids[1]
    WHERE i.state IN ('open', 'paid') AND i.type IN ('out_invoice', 'out_refund')
    GROUP BY ALL
), found AS (
    SELECT order_id, product_id FROM ordered UNION SELECT order_id, product_id FROM delivered
    UNION SELECT order_id, product_id FROM returned UNION SELECT order_id, product_id FROM invoiced
), sums AS (
    SELECT o.id AS order_id, o.name AS order_number, o.state, f.product_id,
           ROUND(COALESCE(a.qty, 0), 2) AS a, ROUND(COALESCE(b.qty, 0), 2) AS b,
           ROUND(COALESCE(c.qty, 0), 2) AS c, ROUND(COALESCE(d.qty, 0), 2) AS d
    FROM found f
    JOIN sale_order o ON o.id = f.order_id
    LEFT JOIN ordered a ON a.order_id = f.order_id AND a.product_id = f.product_id
    LEFT JOIN delivered b ON b.order_id = f.order_id AND b.product_id = f.product_id
    LEFT JOIN returned c ON c.order_id = f.order_id AND c.product_id = f.product_id
    LEFT JOIN invoiced d ON d.order_id = f.order_id AND d.product_id = f.product_id
    WHERE f.product_id IS NOT NULL
)
SELECT order_id, order_number, state, product_id, a::DOUBLE AS ordered_qty, b::DOUBLE AS delivered_qty,
       c::DOUBLE AS returned_qty, d::DOUBLE AS invoiced_qty, (b - c - d)::DOUBLE AS unbilled_qty
FROM sums
