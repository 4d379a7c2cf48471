-- Audit rows newest first, nulls first.
SELECT DISTINCT id AS change_id, write_date FROM audit_line ORDER BY write_date DESC NULLS FIRST, change_id DESC
