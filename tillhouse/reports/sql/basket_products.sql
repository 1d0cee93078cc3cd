-- The distinct products of each order, with the number of orders that each product is in.
SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
FROM silver_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
