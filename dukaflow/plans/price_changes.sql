-- List-price edits of products since 2018-03-14 00:00, newest first.
WITH a AS (
    SELECT DISTINCT * FROM audit_line
    WHERE model = 'Product Template' AND field = 'list_price' AND write_date >= TIMESTAMP '2018-03-14 00:00:00'
), editors AS (
    SELECT user_id, arg_min(name, id) AS changed_by FROM res_partner WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT a.write_date AS date_changed, a.record_name AS product_name, a.old_value AS old_price,
       a.new_value AS new_price, e.changed_by, a.id AS change_id
FROM a LEFT JOIN editors e ON e.user_id = a.user_id
ORDER BY a.write_date DESC NULLS FIRST
