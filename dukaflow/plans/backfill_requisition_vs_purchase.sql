-- Requested against purchased quantity for every day from 2018-03-01 to 2018-03-31.
WITH req AS (
    SELECT CAST(requisition_date AS DATE) AS date_report, product_id, uom_name,
           SUM(product_qty) AS qty, SUM(qty_to_purchase) AS qty_2p,
           SUM(pending_in) AS pend_in, SUM(pending_out) AS pend_out,
           AVG(qty_available) AS qoh_avg
    FROM requisition_line
    WHERE CAST(requisition_date AS DATE) >= DATE '2018-03-01' AND CAST(requisition_date AS DATE) < DATE '2018-04-01'
    GROUP BY ALL
), bought AS (
    SELECT CAST(create_date AS DATE) AS day, product_id, SUM(product_qty / NULLIF(uom_factor, 0)) AS bought
    FROM purchase_line
    WHERE state = 'approved'
    GROUP BY ALL
), r AS (
    SELECT req.*, p.default_code, p.name AS pname, c.name AS cname, p.can_stock, b.bought,
           COALESCE(ROUND(qoh_avg::DECIMAL(38, 10), 2), 0) AS qoh,
           COALESCE(ROUND(qty, 2), 0) AS ordered,
           ROUND((COALESCE(b.bought, 0) - COALESCE(qty_2p, 0))::DECIMAL(38, 12), 2) AS diff
    FROM req
    JOIN product p ON p.id = req.product_id
    JOIN product_category c ON c.id = p.categ_id
    LEFT JOIN bought b ON b.product_id = req.product_id AND b.day = req.date_report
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
