-- Invoiced lines of orders confirmed on 2018-03-16 and due 2018-03-17, agent with a route.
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
