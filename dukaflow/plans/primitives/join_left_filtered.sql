-- Purchase lines with a done move.
SELECT DISTINCT pl.id AS line_id, m.id AS move_id FROM purchase_line pl
LEFT JOIN stock_move m ON m.purchase_line_id = pl.id WHERE m.state = 'done'
