-- Due, complete and punctual orders per route and week.
WITH moves AS (
    SELECT DISTINCT id, sale_id, product_id, write_date,
           COALESCE((product_qty / NULLIF(uom_factor, 0))::DECIMAL(38, 12), 0) AS qty
    FROM stock_move WHERE state = 'done'
), due AS (
    SELECT id, partner_id, date_delivery, COALESCE(len(list_filter(redelivery_dates, lambda x: x IS NOT NULL)), 0) > 0 AS rescheduled
    FROM sale_order WHERE state IN ('sale', 'progress', 'done') AND date_delivery IS NOT NULL
), wanted AS (
    SELECT o.id, o.partner_id, o.date_delivery, o.rescheduled, l.product_id, ROUND(SUM(l.product_uom_qty), 2) AS qty
    FROM due o JOIN sale_order_line l ON l.order_id = o.id WHERE l.product_id IS NOT NULL
    GROUP BY ALL
), products AS (
    SELECT w.*, ROUND(COALESCE(SUM(m.qty), 0), 2) >= w.qty AS complete,
           ROUND(COALESCE(SUM(m.qty) FILTER (CAST(m.write_date AS DATE) <= w.date_delivery), 0), 2) >= w.qty AS on_time
    FROM wanted w LEFT JOIN moves m ON m.sale_id = w.id AND m.product_id = w.product_id
    GROUP BY w.id, w.partner_id, w.date_delivery, w.rescheduled, w.product_id, w.qty
), per_order AS (
    SELECT id, partner_id, date_delivery, bool_and(complete) AS complete, bool_and(on_time) AS on_time, rescheduled
    FROM products GROUP BY ALL
)
SELECT a.route_id, CAST(date_trunc('week', date_delivery) AS DATE) AS week_start, COUNT(*) AS due_orders,
       COUNT(*) FILTER (complete) AS complete_orders, COUNT(*) FILTER (on_time) AS on_time_orders,
       COUNT(*) FILTER (on_time) / COUNT(*) AS on_time_rate, COUNT(*) FILTER (rescheduled) AS rescheduled_orders
FROM per_order o LEFT JOIN res_partner a ON a.id = o.partner_id
GROUP BY 1, 2
