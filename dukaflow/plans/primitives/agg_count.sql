-- Orders per agent, delivery day and creation day.
SELECT partner_id, date_delivery, CAST(create_date AS DATE) AS date_created, COUNT(*) AS orders FROM sale_order GROUP BY ALL
