-- Latest move per product; a null time is latest, ties to the highest id.
SELECT product_id, move_id, write_date FROM (
    SELECT product_id, id AS move_id, write_date,
           row_number() OVER (PARTITION BY product_id ORDER BY write_date DESC NULLS FIRST, id DESC) AS rn
    FROM stock_move) WHERE rn = 1
