-- Means pass through a decimal so that one exactly on a half is rounded as such.
SELECT seller_id, count(DISTINCT order_id) AS total_orders, sum(price)::DOUBLE AS total_revenue,
       round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score,
       round(avg(if(delivered <= promised, 100, 0))::DECIMAL(28, 10), 1)::DOUBLE AS on_time_delivery_rate,
       round(avg(delivery_days)::DECIMAL(28, 10), 1)::DOUBLE AS avg_delivery_days
FROM reviewed_lines
GROUP BY ALL
