WITH purchases AS (
    SELECT customer_id, order_purchase_timestamp AS purchased,
           date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM silver_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, purchased)::INTEGER AS months_since, count(*) AS order_count,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
