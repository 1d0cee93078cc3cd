-- Means pass through a decimal so that one exactly on a half is rounded as such.
SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_amount)::DOUBLE AS total_spent,
       round(avg(total_amount)::DECIMAL(28, 8), 2)::DOUBLE AS avg_order_value, max(purchased) AS last_order_date,
       round(avg(review_score)::DECIMAL(28, 10), 1)::DOUBLE AS avg_review_score
FROM reviewed_lines
GROUP BY ALL
