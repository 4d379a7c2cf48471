-- Rows stored and skipped per snapshot table when the seven daily loads run for 2018-03-16
-- into empty tables: distinct keys are stored, the rest are duplicates.
SELECT 'confirmed_sale_order' AS table_name, COUNT(DISTINCT struct_pack(sol_id := sol_id)) AS inserted,
       COUNT(*) - COUNT(DISTINCT struct_pack(sol_id := sol_id)) AS duplicates
FROM (
    SELECT o.id AS so_id, o.name AS so_name, o.date_order, o.date_delivery, l.product_id,
           p.default_code AS product_code, p.name AS product_name, l.product_uom_qty::DOUBLE AS qty_ordered,
           a.id AS agent_id, a.name AS agent_name, c.id AS customer_id, c.name AS customer_name,
           a.route_id, a.route_name, l.id AS sol_id, (l.product_uom_qty * l.price_unit)::DOUBLE AS sol_value,
           o.state AS so_state, o.date_order AS date_report
    FROM sale_order o
    JOIN sale_order_line l ON l.order_id = o.id
    JOIN product p ON p.id = l.product_id
    JOIN res_partner a ON a.id = o.partner_id AND a.route_id IS NOT NULL
    JOIN res_partner c ON c.id = o.customer_id
    WHERE o.date_order = DATE '2018-03-16' AND o.state IN ('sale', 'done')
)
UNION ALL
SELECT 'requisition_vs_purchase' AS table_name, COUNT(DISTINCT struct_pack(product_id := product_id, date_report := date_report)) AS inserted,
       COUNT(*) - COUNT(DISTINCT struct_pack(product_id := product_id, date_report := date_report)) AS duplicates
FROM (
    WITH req AS (
        SELECT CAST(requisition_date AS DATE) AS date_report, product_id, uom_name,
               SUM(product_qty) AS qty, SUM(qty_to_purchase) AS qty_2p,
               SUM(pending_in) AS pend_in, SUM(pending_out) AS pend_out,
               AVG(qty_available) AS qoh_avg
        FROM requisition_line
        WHERE CAST(requisition_date AS DATE) = DATE '2018-03-16'
        GROUP BY ALL
    ), bought AS (
        SELECT product_id, SUM(product_qty / NULLIF(uom_factor, 0)) AS bought
        FROM purchase_line
        WHERE state = 'approved' AND CAST(create_date AS DATE) = DATE '2018-03-16'
        GROUP BY product_id
    ), r AS (
        SELECT req.*, p.default_code, p.name AS pname, c.name AS cname, p.can_stock, b.bought,
               COALESCE(ROUND(qoh_avg::DECIMAL(38, 10), 2), 0) AS qoh,
               COALESCE(ROUND(qty, 2), 0) AS ordered,
               ROUND((COALESCE(b.bought, 0) - COALESCE(qty_2p, 0))::DECIMAL(38, 12), 2) AS diff
        FROM req
        JOIN product p ON p.id = req.product_id
        JOIN product_category c ON c.id = p.categ_id
        LEFT JOIN bought b ON b.product_id = req.product_id
    )
    SELECT product_id, default_code AS product_code, pname AS product_name,
           cname AS product_categ_name, can_stock, qoh::DOUBLE AS qoh, uom_name,
           ordered::DOUBLE AS qty_ordered,
           COALESCE(pend_out, 0)::DOUBLE AS pending_out_qty,
           COALESCE(pend_in, 0)::DOUBLE AS pending_in_qty,
           COALESCE(qty_2p, 0)::DOUBLE AS qty_2_purchase,
           COALESCE(ROUND(bought::DECIMAL(38, 12), 2), 0)::DOUBLE AS qty_purchased,
           CASE
               WHEN qty_2p IS NOT NULL AND bought > 0 AND diff = 0 THEN 'purchased'
               WHEN qty_2p IS NOT NULL AND bought > 0 AND diff < 0 THEN 'less purchased'
               WHEN qty_2p IS NOT NULL AND bought > 0 THEN 'more purchased'
               WHEN diff <= 0 AND qoh >= ordered THEN 'purchase not required'
               ELSE 'not purchased'
           END AS state,
           date_report
    FROM r
)
UNION ALL
SELECT 'purchase_planned_inbound' AS table_name, COUNT(DISTINCT struct_pack(supplier_id := supplier_id, product_id := product_id, date_report := date_report)) AS inserted,
       COUNT(*) - COUNT(DISTINCT struct_pack(supplier_id := supplier_id, product_id := product_id, date_report := date_report)) AS duplicates
FROM (
    WITH bought AS (
        SELECT supplier_id, order_id AS po_id, order_name AS po_name, product_id,
               SUM(product_qty / NULLIF(uom_factor, 0)) AS bought
        FROM purchase_line
        WHERE state = 'approved' AND CAST(create_date AS DATE) = DATE '2018-03-16'
        GROUP BY ALL
    ), planned AS (
        SELECT DISTINCT order_id FROM purchase_line
        WHERE CAST(date_planned AS DATE) = DATE '2018-03-16'
    ), moves AS (
        SELECT DISTINCT id, product_id, product_qty, uom_factor, purchase_order_id
        FROM stock_move
        WHERE state = 'done' AND location_dest_id IN (12)
          AND location_id IS NOT NULL AND location_id NOT IN (12)
    ), received AS (
        SELECT product_id, SUM(COALESCE(product_qty / NULLIF(uom_factor, 0), 0)) AS received
        FROM moves WHERE purchase_order_id IN (SELECT order_id FROM planned)
        GROUP BY product_id
    )
    SELECT b.supplier_id, s.name AS supplier_name, b.po_id, b.po_name, b.product_id,
           p.default_code AS product_code, p.name AS product_name,
           COALESCE(ROUND(b.bought::DECIMAL(38, 12), 2), 0)::DOUBLE AS qty_purchased,
           COALESCE(ROUND(r.received::DECIMAL(38, 12), 2), 0)::DOUBLE AS qty_received,
           CASE
               WHEN r.received IS NULL THEN 'not received'
               WHEN ROUND((r.received - COALESCE(b.bought, 0))::DECIMAL(38, 12), 2) = 0 THEN 'received'
               WHEN ROUND((r.received - COALESCE(b.bought, 0))::DECIMAL(38, 12), 2) < 0 THEN 'less received'
               ELSE 'more received'
           END AS state,
           DATE '2018-03-16' AS date_report
    FROM bought b
    JOIN product p ON p.id = b.product_id
    JOIN res_partner s ON s.id = b.supplier_id
    LEFT JOIN received r ON r.product_id = b.product_id
)
UNION ALL
SELECT 'available_qty_outbound' AS table_name, COUNT(DISTINCT struct_pack(product_id := product_id, date_report := date_report)) AS inserted,
       COUNT(*) - COUNT(DISTINCT struct_pack(product_id := product_id, date_report := date_report)) AS duplicates
FROM (
    WITH req AS (
        SELECT product_id, AVG(qty_available) AS qoh_avg
        FROM requisition_line WHERE CAST(requisition_date AS DATE) = DATE '2018-03-16'
        GROUP BY product_id
    ), moves AS (
        SELECT DISTINCT id, product_id, product_qty, uom_factor
        FROM stock_move
        WHERE state = 'done' AND CAST(scheduled_date AS DATE) = DATE '2018-03-16'
          AND location_dest_id IN (12) AND location_id IS NOT NULL AND location_id NOT IN (12)
    ), inbound AS (
        SELECT product_id, SUM(COALESCE(product_qty / NULLIF(uom_factor, 0), 0)) AS inbound
        FROM moves GROUP BY product_id
    ), outbound AS (
        SELECT l.product_id, SUM(l.product_uom_qty) AS outbound
        FROM sale_order_line l JOIN sale_order o ON o.id = l.order_id
        WHERE o.state IN ('done', 'progress') AND o.date_delivery = DATE '2018-03-17'
        GROUP BY l.product_id
    )
    SELECT r.product_id, p.default_code AS product_code, p.name AS product_name,
           ROUND(COALESCE(r.qoh_avg, 0)::DECIMAL(38, 10), 2)::DOUBLE AS qoh,
           ROUND(COALESCE(i.inbound, 0)::DECIMAL(38, 12), 2)::DOUBLE AS qty_inbound,
           ROUND((COALESCE(r.qoh_avg, 0) + COALESCE(i.inbound, 0))::DECIMAL(38, 10), 2)::DOUBLE AS qty_available,
           ROUND(COALESCE(o.outbound, 0), 2)::DOUBLE AS qty_outbound,
           DATE '2018-03-17' AS date_delivery, DATE '2018-03-16' AS date_report
    FROM req r
    JOIN product p ON p.id = r.product_id
    LEFT JOIN inbound i ON i.product_id = r.product_id
    LEFT JOIN outbound o ON o.product_id = r.product_id
)
UNION ALL
SELECT 'delivery_manifest' AS table_name, COUNT(DISTINCT struct_pack(so_id := so_id, product_id := product_id, date_report := date_report)) AS inserted,
       COUNT(*) - COUNT(DISTINCT struct_pack(so_id := so_id, product_id := product_id, date_report := date_report)) AS duplicates
FROM (
    WITH billed AS (
        SELECT DISTINCT i.id AS inv_line, UNNEST(i.sale_line_ids) AS sale_line_id FROM invoice_line i
    )
    SELECT o.id AS so_id, o.name AS so_name, o.state AS so_state, o.date_order,
           CAST(o.confirmation_date AS DATE) AS date_confirm, o.date_delivery,
           a.id AS agent_id, a.name AS agent_name, a.route_id, a.route_name,
           i.invoice_id, i.number AS invoice_number, i.receipt_ref, i.state AS invoice_state,
           i.product_id, p.default_code AS product_code, p.name AS product_name,
           i.quantity::DOUBLE AS qty_invoice, DATE '2018-03-16' AS date_report, i.date_invoice
    FROM sale_order o
    JOIN res_partner a ON a.id = o.partner_id AND a.route_id IS NOT NULL
    JOIN sale_order_line l ON l.order_id = o.id
    JOIN billed b ON b.sale_line_id = l.id
    JOIN invoice_line i ON i.id = b.inv_line
    JOIN product p ON p.id = i.product_id
    WHERE o.state IN ('done', 'progress') AND CAST(o.confirmation_date AS DATE) = DATE '2018-03-16'
      AND o.date_delivery = DATE '2018-03-17'
)
UNION ALL
SELECT 'delivery_returns' AS table_name, COUNT(DISTINCT struct_pack(so_id := so_id, product_id := product_id, date_report := date_report)) AS inserted,
       COUNT(*) - COUNT(DISTINCT struct_pack(so_id := so_id, product_id := product_id, date_report := date_report)) AS duplicates
FROM (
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
)
UNION ALL
SELECT 'historical_qoh' AS table_name, COUNT(DISTINCT struct_pack(product_id := product_id, date_report := date_report)) AS inserted,
       COUNT(*) - COUNT(DISTINCT struct_pack(product_id := product_id, date_report := date_report)) AS duplicates
FROM (
    WITH moves AS (
        SELECT DISTINCT id, product_id, product_qty, uom_factor
        FROM stock_move
        WHERE state = 'done' AND location_id IN (12)
          AND location_dest_id IS NOT NULL AND location_dest_id NOT IN (12)
          AND CAST(write_date AS DATE) BETWEEN DATE '2018-02-14' AND DATE '2018-03-16'
    ), outflow AS (
        SELECT product_id, SUM(COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0)) AS outflow
        FROM moves GROUP BY product_id
    )
    SELECT r.product_id, p.default_code AS product_code, p.name AS product_name,
           r.qty_available::DOUBLE AS qty_on_hand,
           ROUND((r.product_qty / NULLIF(r.uom_factor, 0))::DECIMAL(38, 12), 1)::DOUBLE AS qty_ordered,
           ROUND(o.outflow / 26, 1)::DOUBLE AS avg_4_wk_sale,
           DATE '2018-03-16' AS date_report
    FROM requisition_line r
    JOIN product p ON p.id = r.product_id
    JOIN outflow o ON o.product_id = r.product_id
    WHERE CAST(r.requisition_date AS DATE) = DATE '2018-03-16'
)
