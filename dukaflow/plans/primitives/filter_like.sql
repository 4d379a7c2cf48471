-- Invoice lines numbered SAJ... or from 2017.
SELECT id AS line_id, number, receipt_ref FROM invoice_line WHERE number LIKE 'SAJ%' OR number LIKE '%/2017/%'
