-- Means pass through a decimal so that one exactly on a half is rounded as such.
SELECT product_id, count(*) AS total_quantity, sum(price)::DOUBLE AS total_sales,
       round(avg(price)::DECIMAL(28, 8), 2)::DOUBLE AS avg_price,
       round(avg(review_score)::DECIMAL(28, 10), 2)::DOUBLE AS avg_review_score
FROM reviewed_lines
GROUP BY ALL
