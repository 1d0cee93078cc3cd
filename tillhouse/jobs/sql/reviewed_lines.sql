-- Sold lines with their order's mean score: null in order_score and 0 in review_score where there is none.
SELECT *, coalesce(order_score, 0) AS review_score
FROM sold_lines
LEFT JOIN (SELECT order_id, avg(review_score) AS order_score FROM silver_order_reviews GROUP BY ALL) USING (order_id)
