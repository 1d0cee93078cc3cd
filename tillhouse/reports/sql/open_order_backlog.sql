WITH spans AS (
    SELECT customer_state, order_purchase_timestamp::DATE AS opens,
           if(order_delivered_customer_date::DATE < opens, opens, order_delivered_customer_date::DATE) AS closes
    FROM silver_orders LEFT JOIN silver_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND opens IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), moves AS (
    SELECT customer_state, opens AS backlog_date, 1 AS step FROM spans
    UNION ALL SELECT customer_state, closes, -1 FROM spans WHERE closes IS NOT NULL
)
SELECT customer_state, backlog_date, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       (sum(sum(step)) OVER (PARTITION BY customer_state ORDER BY backlog_date))::BIGINT AS open_orders
FROM moves
GROUP BY customer_state, backlog_date
