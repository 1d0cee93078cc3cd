WITH raw_keys AS (
    SELECT 'orders' AS table_name, order_id AS id, 0 AS part, batch_id FROM raw_orders
    UNION ALL SELECT 'order_items', order_id, order_item_id, batch_id FROM raw_order_items
    UNION ALL SELECT 'order_payments', order_id, payment_sequential, batch_id FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', review_id, 0, batch_id FROM raw_order_reviews
    UNION ALL SELECT unnest(['orders', 'order_items', 'order_payments', 'order_reviews']), NULL, NULL, NULL
), per_key AS (
    SELECT table_name,
           count(*) FILTER (batch_id = 'live_stream') AS live,
           count(*) FILTER (batch_id <> 'live_stream') AS batched,
           if(table_name = 'order_payments', batched, least(batched, 1)) AS stored,
           id IS NOT NULL AND part IS NOT NULL AND live > 0 AND batched > 0 AS is_match
    FROM raw_keys
    GROUP BY table_name, id, part
)
SELECT table_name, sum(live)::BIGINT AS live_rows, sum(stored)::BIGINT AS rows_before,
       sum(if(is_match, stored, 0))::BIGINT AS rows_updated,
       count(*) FILTER (live > 0 AND NOT is_match) AS rows_inserted,
       rows_before + rows_inserted AS rows_after
FROM per_key
GROUP BY table_name
