WITH payments AS (
    SELECT * FROM cleaned_payments
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY batch_id DESC, line_no DESC) = 1
), mix AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, payment_type,
           count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(payment_value::DECIMAL(20, 2)), 0) AS total, avg(payment_installments) AS avg_installments
    FROM payments JOIN silver_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT purchase_month, payment_type, payment_count, order_count, total::DOUBLE AS paid,
       paid / nullif(sum(total) OVER (PARTITION BY purchase_month), 0)::DOUBLE AS month_share, avg_installments
FROM mix
