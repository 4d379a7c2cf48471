-- Products ordered or invoiced.
SELECT product_id FROM sale_order_line UNION SELECT product_id FROM invoice_line
