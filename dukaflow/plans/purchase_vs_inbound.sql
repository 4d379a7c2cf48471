-- Purchased against received base quantity for purchase lines approved on 2018-03-16, location 12.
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
