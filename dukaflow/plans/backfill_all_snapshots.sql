-- Stored and skipped rows per snapshot table and day when the seven loads run for every day
-- from 2018-03-01 to 2018-03-31 into empty tables, in date order.
WITH
r01 AS (
    SELECT l.id AS sol_id, o.date_order AS date_report
    FROM sale_order o
    JOIN sale_order_line l ON l.order_id = o.id
    JOIN product p ON p.id = l.product_id
    JOIN res_partner a ON a.id = o.partner_id AND a.route_id IS NOT NULL
    JOIN res_partner c ON c.id = o.customer_id
    WHERE o.date_order >= DATE '2018-03-01' AND o.date_order < DATE '2018-04-01' AND o.state IN ('sale', 'done')
),
r02 AS (
    SELECT r.product_id, r.date_report
    FROM (SELECT CAST(requisition_date AS DATE) AS date_report, product_id, uom_name FROM requisition_line
          WHERE requisition_date >= TIMESTAMP '2018-03-01' AND requisition_date < TIMESTAMP '2018-04-01'
          GROUP BY ALL) r
    JOIN product p ON p.id = r.product_id
    JOIN product_category c ON c.id = p.categ_id
),
r03 AS (
    SELECT b.supplier_id, b.product_id, b.date_report
    FROM (SELECT CAST(create_date AS DATE) AS date_report, supplier_id, order_id, order_name, product_id
          FROM purchase_line
          WHERE state = 'approved' AND create_date >= TIMESTAMP '2018-03-01' AND create_date < TIMESTAMP '2018-04-01'
          GROUP BY ALL) b
    JOIN product p ON p.id = b.product_id
    JOIN res_partner s ON s.id = b.supplier_id
),
r04 AS (
    SELECT r.product_id, r.date_report
    FROM (SELECT CAST(requisition_date AS DATE) AS date_report, product_id FROM requisition_line
          WHERE requisition_date >= TIMESTAMP '2018-03-01' AND requisition_date < TIMESTAMP '2018-04-01'
          GROUP BY ALL) r
    JOIN product p ON p.id = r.product_id
),
billed AS (
    SELECT DISTINCT i.id AS inv_line, UNNEST(i.sale_line_ids) AS sale_line_id FROM invoice_line i
),
r05 AS (
    SELECT o.id AS so_id, i.product_id, CAST(o.confirmation_date AS DATE) AS date_report
    FROM sale_order o
    JOIN res_partner a ON a.id = o.partner_id AND a.route_id IS NOT NULL
    JOIN sale_order_line l ON l.order_id = o.id
    JOIN billed b ON b.sale_line_id = l.id
    JOIN invoice_line i ON i.id = b.inv_line
    JOIN product p ON p.id = i.product_id
    WHERE o.state IN ('done', 'progress')
      AND o.confirmation_date >= TIMESTAMP '2018-03-01' AND o.confirmation_date < TIMESTAMP '2018-04-01'
      AND o.date_delivery = CASE WHEN isodow(CAST(o.confirmation_date AS DATE) + 1) = 7
                                 THEN CAST(o.confirmation_date AS DATE) + 2
                                 ELSE CAST(o.confirmation_date AS DATE) + 1 END
),
r06 AS (
    SELECT o.id AS so_id, r.product_id, CAST(r.date AS DATE) AS date_report
    FROM (SELECT *,
                 CASE WHEN strpos(ref, ',') > 0
                       AND regexp_matches(trim(substr(ref, strpos(ref, ',') + 1)), '^[+-]?[0-9]+$')
                      THEN TRY_CAST(trim(substr(ref, strpos(ref, ',') + 1)) AS BIGINT) END AS ref_order
          FROM return_line
          WHERE date >= TIMESTAMP '2018-03-01' AND date < TIMESTAMP '2018-04-01' AND reason_code IS NOT NULL) r
    JOIN sale_order o ON o.id = r.ref_order
    JOIN res_partner a ON a.id = r.partner_id
    JOIN product p ON p.id = r.product_id
),
days AS (
    SELECT CAST(range AS DATE) AS x FROM range(TIMESTAMP '2018-03-01', TIMESTAMP '2018-04-01', INTERVAL 1 DAY)
),
out_moves AS (
    SELECT DISTINCT id, product_id, CAST(write_date AS DATE) AS day
    FROM stock_move
    WHERE state = 'done' AND location_id IN (12) AND location_dest_id IS NOT NULL AND location_dest_id NOT IN (12)
),
outflow AS (
    SELECT DISTINCT d.x, m.product_id FROM days d JOIN out_moves m ON m.day BETWEEN d.x - INTERVAL 30 DAY AND d.x
),
r07 AS (
    SELECT r.product_id, o.x AS date_report
    FROM requisition_line r
    JOIN product p ON p.id = r.product_id
    JOIN outflow o ON o.product_id = r.product_id AND o.x = CAST(r.requisition_date AS DATE)
),
first_day AS (
    SELECT sol_id, MIN(date_report) AS first_report FROM r01 GROUP BY sol_id
),
per_day AS (
    SELECT 'confirmed_sale_order' AS table_name, r.date_report,
           COUNT(DISTINCT CASE WHEN r.date_report = f.first_report THEN struct_pack(k := r.sol_id) END) AS inserted,
           COUNT(*) AS offered
    FROM r01 r JOIN first_day f ON f.sol_id IS NOT DISTINCT FROM r.sol_id GROUP BY r.date_report
    UNION ALL
    SELECT 'requisition_vs_purchase', date_report, COUNT(DISTINCT struct_pack(a := product_id)), COUNT(*) FROM r02 GROUP BY date_report
    UNION ALL
    SELECT 'purchase_planned_inbound', date_report, COUNT(DISTINCT struct_pack(a := supplier_id, b := product_id)), COUNT(*) FROM r03 GROUP BY date_report
    UNION ALL
    SELECT 'available_qty_outbound', date_report, COUNT(DISTINCT struct_pack(a := product_id)), COUNT(*) FROM r04 GROUP BY date_report
    UNION ALL
    SELECT 'delivery_manifest', date_report, COUNT(DISTINCT struct_pack(a := so_id, b := product_id)), COUNT(*) FROM r05 GROUP BY date_report
    UNION ALL
    SELECT 'delivery_returns', date_report, COUNT(DISTINCT struct_pack(a := so_id, b := product_id)), COUNT(*) FROM r06 GROUP BY date_report
    UNION ALL
    SELECT 'historical_qoh', date_report, COUNT(DISTINCT struct_pack(a := product_id)), COUNT(*) FROM r07 GROUP BY date_report
)
SELECT table_name, date_report, inserted, offered - inserted AS duplicates FROM per_day
