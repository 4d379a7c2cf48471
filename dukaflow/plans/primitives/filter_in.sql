-- IN and NOT IN on a nullable column; null passes neither.
SELECT id AS line_id, warehouse,
       COALESCE(warehouse IN ('Main Warehouse', 'Transit Store'), FALSE) AS in_list,
       COALESCE(warehouse NOT IN ('Main Warehouse', 'Transit Store'), FALSE) AS not_in_list
FROM purchase_line
