-- Per active reorder rule on 2018-03-16: stock over locations 12 and 61, sales since 2018-02-14, cover and band.
WITH moves AS (
    SELECT DISTINCT id, product_id, product_qty, uom_factor, location_id, location_dest_id
    FROM stock_move WHERE state = 'done'
), flows AS (
    SELECT product_id,
           CASE WHEN location_dest_id IN (12, 61) AND location_id IS NOT NULL AND location_id NOT IN (12, 61)
                THEN COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0) ELSE 0 END AS inflow,
           CASE WHEN location_id IN (12, 61) AND location_dest_id IS NOT NULL AND location_dest_id NOT IN (12, 61)
                THEN COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0) ELSE 0 END AS outflow
    FROM moves
), soh AS (
    SELECT product_id, ROUND(SUM(inflow) - SUM(outflow), 1) AS qoh FROM flows GROUP BY product_id
), sales AS (
    SELECT product_id, SUM(quantity) AS sold FROM invoice_line
    WHERE state <> 'cancel' AND number LIKE 'SAJ%'
      AND date_invoice BETWEEN DATE '2018-02-14' AND DATE '2018-03-16'
    GROUP BY product_id
), last_po AS (
    SELECT product_id, MAX(date_order) AS last_ordered FROM purchase_line GROUP BY product_id
), rows AS (
    SELECT p.name AS product_name, p.default_code AS code, par.name AS category, c.name AS sub_category,
           COALESCE(s.qoh, 0) AS qoh, p.reorder_min, p.reorder_max, sa.sold, lp.last_ordered
    FROM product p
    LEFT JOIN product_category c ON c.id = p.categ_id
    LEFT JOIN product_category par ON par.id = c.parent_id
    LEFT JOIN soh s ON s.product_id = p.id
    LEFT JOIN sales sa ON sa.product_id = p.id
    LEFT JOIN last_po lp ON lp.product_id = p.id
    WHERE p.reorder_active AND p.can_stock
)
SELECT DISTINCT product_name, code, category, sub_category, qoh::DOUBLE AS qoh,
       reorder_min::DOUBLE AS min_qty, reorder_max::DOUBLE AS max_qty,
       (sold / 26)::DOUBLE AS avg_sales, last_ordered,
       ROUND((qoh * 26 / NULLIF(sold, 0))::DECIMAL(38, 10), 2)::DOUBLE AS replenish_cover,
       CASE WHEN qoh >= reorder_max THEN 'Over Max'
            WHEN qoh >= reorder_min AND qoh < reorder_max THEN 'Within Min/Max'
            WHEN qoh < reorder_min THEN 'Under Min' END AS comment
FROM rows
