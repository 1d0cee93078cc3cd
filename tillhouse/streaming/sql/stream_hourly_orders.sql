SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM cleaned_orders
WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY ALL
