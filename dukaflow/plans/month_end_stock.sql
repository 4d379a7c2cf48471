-- Stock per location, product and month end, each balance summed anew over all moves up to that day.
WITH moves AS (
    SELECT DISTINCT id, product_id, CAST(date_trunc('month', write_date) AS DATE) AS month, location_id, location_dest_id,
           COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0) AS qty
    FROM stock_move
    WHERE state = 'done' AND location_id <> location_dest_id
), flows AS (
    SELECT location_dest_id AS location_id, product_id, month, qty AS entered, 0 AS parted FROM moves
    WHERE location_dest_id IN (12, 13, 61)
    UNION ALL
    SELECT location_id, product_id, month, 0, qty FROM moves WHERE location_id IN (12, 13, 61)
), pairs AS (
    SELECT location_id, product_id, MIN(month) AS first_month FROM flows GROUP BY ALL
), calendar AS (
    SELECT p.location_id, p.product_id,
           CAST(UNNEST(generate_series(first_month, (SELECT MAX(month) FROM flows), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM pairs p
), balances AS (
    SELECT c.location_id, c.product_id, last_day(c.month) AS month_end,
           ROUND(COALESCE(SUM(entered) FILTER (f.month = c.month), 0), 2) AS in_qty,
           ROUND(COALESCE(SUM(parted) FILTER (f.month = c.month), 0), 2) AS out_qty,
           ROUND(SUM(entered) - SUM(parted), 2) AS closing
    FROM calendar c
    JOIN flows f ON f.location_id = c.location_id AND f.product_id = c.product_id AND f.month <= c.month
    GROUP BY ALL
)
SELECT b.location_id, b.product_id, month_end, in_qty::DOUBLE AS in_qty, out_qty::DOUBLE AS out_qty,
       closing::DOUBLE AS closing_qty, (closing * p.standard_price)::DOUBLE AS value
FROM balances b LEFT JOIN product p ON p.id = b.product_id
