-- Each order line with every invoice line billing it.
WITH billed AS (SELECT DISTINCT id AS invoice_line_id, UNNEST(sale_line_ids) AS line_id FROM invoice_line)
SELECT l.id AS line_id, b.invoice_line_id FROM sale_order_line l JOIN billed b ON b.line_id = l.id
