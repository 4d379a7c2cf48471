-- Every audited change written at or after 2018-03-14 00:00, with the editor's name.
WITH a AS (
    SELECT DISTINCT * FROM audit_line WHERE write_date >= TIMESTAMP '2018-03-14 00:00:00'
), editors AS (
    SELECT user_id, arg_min(name, id) AS changed_by FROM res_partner WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT a.id AS change_id, a.log_id, a.write_date, a.model, a.res_id, a.record_name, a.field,
       a.old_value, a.new_value, e.changed_by
FROM a LEFT JOIN editors e ON e.user_id = a.user_id
