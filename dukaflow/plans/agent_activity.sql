-- Orders that count, their lines and value, per agent and week.
WITH placed AS (
    SELECT o.partner_id AS agent_id, CAST(o.date_order AS DATE) AS day,
           (SELECT COUNT(*) FROM sale_order_line l WHERE l.order_id = o.id) AS lines,
           (SELECT SUM(l.product_uom_qty * l.price_unit) FROM sale_order_line l WHERE l.order_id = o.id) AS value
    FROM sale_order o
    WHERE o.state NOT IN ('draft', 'cancel', 'rejected')
), weeks AS (
    SELECT agent_id, CAST(date_trunc('week', day) AS DATE) AS week_start, COUNT(*) AS orders,
           CAST(SUM(lines) AS BIGINT) AS lines, COALESCE(SUM(value), 0)::DOUBLE AS value,
           MIN(day) AS first_order_day, MAX(day) AS last_order_day
    FROM placed GROUP BY 1, 2
)
SELECT w.agent_id, a.name AS agent, w.week_start, w.orders, w.lines, w.value, w.first_order_day, w.last_order_day
FROM weeks w LEFT JOIN res_partner a ON a.id = w.agent_id
