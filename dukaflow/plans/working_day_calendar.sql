-- Six-day-week calendar helpers for every distinct order day.
WITH days AS (SELECT DISTINCT date_order AS day FROM sale_order WHERE date_order IS NOT NULL),
nx AS (SELECT day, CAST(day + 1 AS DATE) AS n1, CAST(day - 1 AS DATE) AS p1 FROM days)
SELECT day,
       CASE WHEN isodow(n1) = 7 THEN CAST(n1 + 1 AS DATE) ELSE n1 END AS next_working_day,
       CASE WHEN isodow(p1) = 7 THEN CAST(p1 - 1 AS DATE) ELSE p1 END AS previous_working_day,
       CASE WHEN isodow(day) = 6 THEN NULL WHEN isodow(day) = 7 THEN CAST(day - 1 AS DATE) ELSE day END AS confirmation_day,
       CAST(isodow(day) - 1 AS INTEGER) AS weekday,
       upper(dayname(day)) AS day_name
FROM nx
