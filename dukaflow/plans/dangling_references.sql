-- Missing and dangling references, one lookup per reference column.
WITH moves AS (SELECT DISTINCT id, product_id, sale_id, purchase_line_id FROM stock_move), found AS (
    SELECT 'product.categ_id' AS source, 'product_category' AS target, categ_id AS value, categ_id IN (SELECT id FROM product_category) AS known FROM product
    UNION ALL
    SELECT 'product_category.parent_id' AS source, 'product_category' AS target, parent_id AS value, parent_id IN (SELECT id FROM product_category) AS known FROM product_category
    UNION ALL
    SELECT 'res_partner.associate_id' AS source, 'res_partner' AS target, associate_id AS value, associate_id IN (SELECT id FROM res_partner) AS known FROM res_partner
    UNION ALL
    SELECT 'sale_order.partner_id' AS source, 'res_partner' AS target, partner_id AS value, partner_id IN (SELECT id FROM res_partner) AS known FROM sale_order
    UNION ALL
    SELECT 'sale_order.customer_id' AS source, 'res_partner' AS target, customer_id AS value, customer_id IN (SELECT id FROM res_partner) AS known FROM sale_order
    UNION ALL
    SELECT 'sale_order.associate_id' AS source, 'res_partner' AS target, associate_id AS value, associate_id IN (SELECT id FROM res_partner) AS known FROM sale_order
    UNION ALL
    SELECT 'sale_order_line.product_id' AS source, 'product' AS target, product_id AS value, product_id IN (SELECT id FROM product) AS known FROM sale_order_line
    UNION ALL
    SELECT 'sale_order_line.order_id' AS source, 'sale_order' AS target, order_id AS value, order_id IN (SELECT id FROM sale_order) AS known FROM sale_order_line
    UNION ALL
    SELECT 'requisition_line.product_id' AS source, 'product' AS target, product_id AS value, product_id IN (SELECT id FROM product) AS known FROM requisition_line
    UNION ALL
    SELECT 'purchase_line.product_id' AS source, 'product' AS target, product_id AS value, product_id IN (SELECT id FROM product) AS known FROM purchase_line
    UNION ALL
    SELECT 'purchase_line.supplier_id' AS source, 'res_partner' AS target, supplier_id AS value, supplier_id IN (SELECT id FROM res_partner) AS known FROM purchase_line
    UNION ALL
    SELECT 'stock_move.product_id' AS source, 'product' AS target, product_id AS value, product_id IN (SELECT id FROM product) AS known FROM moves
    UNION ALL
    SELECT 'stock_move.sale_id' AS source, 'sale_order' AS target, sale_id AS value, sale_id IN (SELECT id FROM sale_order) AS known FROM moves
    UNION ALL
    SELECT 'stock_move.purchase_line_id' AS source, 'purchase_line' AS target, purchase_line_id AS value, purchase_line_id IN (SELECT id FROM purchase_line) AS known FROM moves
    UNION ALL
    SELECT 'invoice_line.product_id' AS source, 'product' AS target, product_id AS value, product_id IN (SELECT id FROM product) AS known FROM invoice_line
    UNION ALL
    SELECT 'invoice_line.partner_id' AS source, 'res_partner' AS target, partner_id AS value, partner_id IN (SELECT id FROM res_partner) AS known FROM invoice_line
    UNION ALL
    SELECT 'return_line.product_id' AS source, 'product' AS target, product_id AS value, product_id IN (SELECT id FROM product) AS known FROM return_line
    UNION ALL
    SELECT 'return_line.partner_id' AS source, 'res_partner' AS target, partner_id AS value, partner_id IN (SELECT id FROM res_partner) AS known FROM return_line
    UNION ALL
    SELECT 'pricelist_item.product_id' AS source, 'product' AS target, product_id AS value, product_id IN (SELECT id FROM product) AS known FROM pricelist_item
)
SELECT source, target, COUNT(*) AS total, COUNT(*) FILTER (value IS NULL) AS missing,
       COUNT(*) FILTER (NOT known) AS dangling, COUNT(DISTINCT value) FILTER (NOT known) AS dangling_ids
FROM found GROUP BY source, target
