-- Orders due to institutions on 2018-03-17 and 2018-03-18.
SELECT a.name AS institution, COUNT(*) AS orders, CAST(o.create_date AS DATE) AS date_created, o.date_delivery
FROM sale_order o
JOIN res_partner a ON a.id = o.partner_id
WHERE a.name LIKE '%-%' AND o.date_delivery IN (DATE '2018-03-17', DATE '2018-03-18')
GROUP BY ALL
ORDER BY date_delivery
