-- Edits to pricelist items since 2018-03-14 00:00, newest first.
WITH a AS (
    SELECT DISTINCT * FROM audit_line
    WHERE model = 'Pricelist item' AND write_date >= TIMESTAMP '2018-03-14 00:00:00'
), editors AS (
    SELECT user_id, arg_min(name, id) AS changed_by FROM res_partner WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT a.write_date AS date_changed, pi.pricelist_name AS pricelist, a.record_name AS product, a.field,
       a.old_value, a.new_value, e.changed_by, a.id AS change_id
FROM a
LEFT JOIN pricelist_item pi ON pi.id = a.res_id
LEFT JOIN editors e ON e.user_id = a.user_id
ORDER BY a.write_date DESC NULLS FIRST
