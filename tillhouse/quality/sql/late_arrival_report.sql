WITH firsts AS (
    SELECT *, arrived_at::DATE - order_purchase_timestamp::DATE AS lag_days
    FROM cleaned_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id, line_no) = 1
), deadlines AS (
    SELECT batch_id,
           max(max(arrived_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS deadline
    FROM cleaned_orders
    GROUP BY batch_id
)
SELECT batch_id, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS new_orders,
       avg(lag_days) AS avg_lag_days, max(lag_days)::INTEGER AS max_lag_days,
       count(*) FILTER (order_purchase_timestamp < deadline) AS late_orders
FROM firsts JOIN deadlines USING (batch_id)
GROUP BY ALL
