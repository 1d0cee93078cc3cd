-- One row per business value of the nine raw tables, as text.
WITH records AS (
    SELECT 'category_translation' AS table_name, to_json(t) AS record FROM raw_category_translation t
    UNION ALL SELECT 'geolocation', to_json(t) FROM raw_geolocation t
    UNION ALL SELECT 'sellers', to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'orders', to_json(t) FROM raw_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'order_payments', to_json(t) FROM raw_order_payments t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM raw_order_reviews t
)
SELECT table_name, coalesce(record ->> 'batch_id', 'batch_1') AS batch_id, column_name, record ->> column_name AS cell
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
WHERE column_name NOT IN ('batch_id', 'line_no', 'arrived_at')
