-- The raw rows of each table and delivery; a table without rows shows 0 for the first delivery.
SELECT 'category_translation' AS table_name, 'batch_1' AS batch_id, count(*) AS row_count FROM raw_category_translation
UNION ALL SELECT 'geolocation', 'batch_1', count(*) FROM raw_geolocation
UNION ALL SELECT 'sellers', 'batch_1', count(*) FROM raw_sellers
UNION ALL SELECT 'customers', 'batch_1', count(*) FROM raw_customers
UNION ALL SELECT 'products', 'batch_1', count(*) FROM raw_products
UNION ALL SELECT 'orders', batch_id, count(*) FROM raw_orders GROUP BY batch_id
UNION ALL SELECT 'order_items', batch_id, count(*) FROM raw_order_items GROUP BY batch_id
UNION ALL SELECT 'order_payments', batch_id, count(*) FROM raw_order_payments GROUP BY batch_id
UNION ALL SELECT 'order_reviews', batch_id, count(*) FROM raw_order_reviews GROUP BY batch_id
UNION ALL SELECT unnest(['orders', 'order_items', 'order_payments', 'order_reviews']), 'batch_1', 0
