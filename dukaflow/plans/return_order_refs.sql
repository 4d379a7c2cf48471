-- Each return's reference resolved to a sale order id.
WITH first_line AS (
    SELECT return_id, arg_min(ref, id) AS ref FROM return_line GROUP BY return_id
), parsed AS (
    SELECT return_id, ref,
           CASE WHEN strpos(ref, ',') > 0
                 AND regexp_matches(trim(substr(ref, strpos(ref, ',') + 1)), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(substr(ref, strpos(ref, ',') + 1)) AS BIGINT) END AS order_id
    FROM first_line
)
SELECT return_id, ref, order_id, order_id IN (SELECT id FROM sale_order) IS TRUE AS resolved FROM parsed
