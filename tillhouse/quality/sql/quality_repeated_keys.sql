WITH keyed AS (
    SELECT 'category_translation' AS table_name, product_category_name AS id, 0 AS part,
           [product_category_name_english] AS contents FROM raw_category_translation
    UNION ALL SELECT 'sellers', seller_id, 0, list_value(*COLUMNS('^seller_')) FROM raw_sellers
    UNION ALL SELECT 'customers', customer_id, 0, list_value(*COLUMNS('^customer_')) FROM raw_customers
    UNION ALL SELECT 'products', product_id, 0,
                     [product_category_name, product_name_lenght::VARCHAR, product_description_lenght::VARCHAR]
              FROM raw_products
    UNION ALL SELECT 'orders', order_id, 0, list_value(*COLUMNS('^(order|customer)_')) FROM raw_orders
    UNION ALL SELECT 'order_items', order_id, order_item_id, [product_id, seller_id, price, freight_value]
              FROM raw_order_items
    UNION ALL SELECT 'order_payments', order_id, payment_sequential, [payment_type, payment_installments, payment_value]
              FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', review_id, 0, list_value(*COLUMNS('^(order|review)_')) FROM raw_order_reviews
), per_key AS (
    SELECT table_name, id IS NOT NULL AND part IS NOT NULL AS whole, count(*) AS n, count(DISTINCT contents) AS variants
    FROM keyed
    GROUP BY table_name, id, part
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows, count(*) FILTER (whole) AS distinct_keys,
       count(*) FILTER (whole AND n > 1) AS repeated_keys, count(*) FILTER (whole AND variants > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (whole), 0) AS max_rows_per_key
FROM (SELECT DISTINCT table_name FROM raw_row_counts WHERE table_name <> 'geolocation')
LEFT JOIN per_key USING (table_name)
GROUP BY ALL
