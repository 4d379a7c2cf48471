-- Every list-price change in the audit feed, each audit row once, with the editor's name.
WITH a AS (
    SELECT DISTINCT * FROM audit_line WHERE model = 'Product Template' AND field = 'list_price'
), editors AS (
    SELECT user_id, arg_min(name, id) AS changed_by FROM res_partner WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT a.id AS change_id, a.write_date AS date_changed, a.record_name AS product_name,
       a.old_value AS old_price, a.new_value AS new_price, e.changed_by
FROM a LEFT JOIN editors e ON e.user_id = a.user_id
