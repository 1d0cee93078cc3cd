WITH published AS (
    SELECT *
    FROM cleaned_orders
    JOIN (VALUES (1, 'batch_1'), (2, 'batch_2'), (3, 'batch_3'), (4, 'batch_4'), (5, 'live_stream'))
        AS versions(version, last_batch) ON batch_id <= last_batch
    QUALIFY row_number() OVER (PARTITION BY version, order_id ORDER BY batch_id DESC, line_no DESC) = 1
)
SELECT version, order_status, count(*) AS order_count, count(order_delivered_customer_date) AS delivered_count,
       max(order_purchase_timestamp) AS last_purchase
FROM published
GROUP BY ALL
