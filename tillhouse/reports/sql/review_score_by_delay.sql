WITH delays AS (
    SELECT review_score AS score, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM silver_order_reviews JOIN silver_orders USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
)
SELECT CASE WHEN delay >= 8 THEN 'late_8_plus' WHEN delay >= 4 THEN 'late_4_7' WHEN delay >= 1 THEN 'late_1_3'
            WHEN delay = 0 THEN 'on_the_day' WHEN delay < 0 THEN 'early' ELSE 'unknown' END AS delay_band,
       count(*) AS review_count, count(*) FILTER (score = 1) AS score_1, count(*) FILTER (score = 2) AS score_2,
       count(*) FILTER (score = 3) AS score_3, count(*) FILTER (score = 4) AS score_4,
       count(*) FILTER (score = 5) AS score_5, avg(score) AS avg_score
FROM delays
GROUP BY ALL
