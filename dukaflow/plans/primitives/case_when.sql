-- Price band per product, null when no branch matches.
SELECT id AS product_id,
       CASE WHEN list_price >= 6000 THEN 'high' WHEN list_price >= 1000 THEN 'mid' WHEN list_price > 0 THEN 'low' END AS price_band
FROM product
