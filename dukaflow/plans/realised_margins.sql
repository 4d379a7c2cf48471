-- Gross margin per product and month; each line looks up the supplier price in force on its own day.
WITH booked AS (
    SELECT *, NULLIF(uom_factor, 0) AS factor FROM invoice_line WHERE state IN ('open', 'paid')
), sales AS (
    SELECT id, product_id, date_invoice, CASE type WHEN 'out_refund' THEN -1 ELSE 1 END AS sign, quantity, price_unit, factor
    FROM booked WHERE type IN ('out_invoice', 'out_refund')
), costed AS (
    SELECT s.*,
           (SELECT arg_max((c.price_unit * c.uom_factor)::DOUBLE, (c.date_invoice, c.id)) FROM booked c
            WHERE c.product_id = s.product_id AND c.type = 'in_invoice' AND c.uom_factor > 0
              AND c.date_invoice <= s.date_invoice) AS supplier_price,
           (SELECT p.standard_price::DOUBLE FROM product p WHERE p.id = s.product_id) AS standard_price
    FROM sales s
), measured AS (
    SELECT CAST(date_trunc('month', date_invoice) AS DATE) AS month, product_id,
           sign * quantity / factor AS base, sign * quantity * price_unit AS revenue,
           sign * (quantity / factor) * COALESCE(supplier_price, standard_price) AS cost
    FROM costed
), months AS (
    SELECT month, product_id,
           ROUND(COALESCE(SUM(base), 0)::DECIMAL(38, 9), 2) AS sold_qty,
           ROUND(SUM(revenue), 2) AS revenue,
           ROUND(COALESCE(SUM(cost), 0)::DECIMAL(38, 9), 2) AS cost,
           ROUND(COALESCE(SUM(revenue) FILTER (cost IS NULL), 0), 2) AS uncosted_revenue
    FROM measured GROUP BY ALL
)
SELECT month, product_id, sold_qty::DOUBLE AS sold_qty, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost,
       uncosted_revenue::DOUBLE AS uncosted_revenue, (revenue - uncosted_revenue - cost)::DOUBLE AS margin
FROM months
