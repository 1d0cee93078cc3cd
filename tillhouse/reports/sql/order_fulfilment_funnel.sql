WITH stages AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS approving,
           epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) AS shipping,
           epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS delivering,
           approving >= 0 AS is_approved, is_approved AND shipping >= 0 AS is_shipped,
           is_shipped AND delivering >= 0 AS is_delivered
    FROM silver_orders
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
SELECT purchase_month, count(*) AS purchased, count(*) FILTER (is_approved) AS approved,
       count(*) FILTER (is_shipped) AS shipped, count(*) FILTER (is_delivered) AS delivered,
       avg(approving / 3.6e9) FILTER (is_approved) AS hours_to_approve,
       avg(shipping / 3.6e9) FILTER (is_shipped) AS hours_to_ship,
       avg(delivering / 3.6e9) FILTER (is_delivered) AS hours_to_deliver
FROM stages
GROUP BY ALL
