WITH stored AS (
    SELECT 'category_translation' AS table_name, count(*) AS silver_rows FROM silver_category_translation
    UNION ALL SELECT 'geolocation', count(*) FROM silver_geolocation
    UNION ALL SELECT 'sellers', count(*) FROM silver_sellers
    UNION ALL SELECT 'customers', count(*) FROM silver_customers
    UNION ALL SELECT 'products', count(*) FROM silver_products
    UNION ALL SELECT 'orders', count(*) FROM silver_orders
    UNION ALL SELECT 'order_items', count(*) FROM silver_order_items
    UNION ALL SELECT 'order_payments', count(*) FROM silver_order_payments
    UNION ALL SELECT 'order_reviews', count(*) FROM silver_order_reviews
)
SELECT table_name, sum(row_count)::BIGINT AS bronze_rows, silver_rows
FROM raw_row_counts JOIN stored USING (table_name)
GROUP BY ALL
