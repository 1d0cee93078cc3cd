WITH batch_orders AS (
    SELECT * FROM cleaned_orders WHERE batch_id <> 'live_stream'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, line_no DESC) = 1
), batch_items AS (
    SELECT * FROM cleaned_items WHERE batch_id <> 'live_stream'
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY batch_id DESC, line_no DESC) = 1
), batch_reviews AS (
    SELECT * FROM cleaned_reviews WHERE batch_id <> 'live_stream'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY batch_id DESC, line_no DESC) = 1
), batch_lines AS (
    SELECT seller_id, order_id, price::DECIMAL(20, 2) AS price, coalesce(score, 0) AS score,
           if(order_delivered_customer_date <= order_estimated_delivery_date, 100, 0) AS on_time,
           order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delivery_days
    FROM batch_items JOIN batch_orders USING (order_id)
    LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM batch_reviews GROUP BY ALL) USING (order_id)
), earlier AS (
    SELECT seller_id, count(DISTINCT order_id) AS orders, sum(price)::DOUBLE AS revenue,
           round(avg(score)::DECIMAL(28, 10), 2)::DOUBLE AS score,
           round(avg(on_time)::DECIMAL(28, 10), 1)::DOUBLE AS on_time,
           round(avg(delivery_days)::DECIMAL(28, 10), 1)::DOUBLE AS delivery_days
    FROM batch_lines
    GROUP BY ALL
)
SELECT coalesce(later.seller_id, earlier.seller_id) AS seller_id,
       CASE WHEN orders IS NULL THEN 'added' WHEN total_orders IS NULL THEN 'removed' ELSE 'changed' END AS change,
       revenue AS revenue_before, later.* EXCLUDE (seller_id)
FROM earlier FULL JOIN gold_seller_performance later ON earlier.seller_id IS NOT DISTINCT FROM later.seller_id
WHERE (orders, revenue, score, on_time, delivery_days)
    IS DISTINCT FROM (total_orders, total_revenue, avg_review_score, on_time_delivery_rate, avg_delivery_days)
