-- Return lines joined to the order named in their reference.
WITH r AS (
    SELECT id AS return_line_id,
           CASE WHEN strpos(ref, ',') > 0
                 AND regexp_matches(trim(substr(ref, strpos(ref, ',') + 1)), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(substr(ref, strpos(ref, ',') + 1)) AS BIGINT) END AS order_id
    FROM return_line)
SELECT r.return_line_id, r.order_id, o.name AS order_number FROM r JOIN sale_order o ON o.id = r.order_id
