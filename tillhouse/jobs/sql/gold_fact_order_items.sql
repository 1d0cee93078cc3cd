WITH paid AS (
    SELECT order_id, sum(payment_value::DECIMAL(20, 2))::DOUBLE AS payment_value, max(payment_type) AS payment_type,
           avg(payment_installments) AS avg_installments
    FROM silver_order_payments
    GROUP BY ALL
)
SELECT order_id, order_item_id, customer_id, product_id, seller_id, price::DOUBLE AS price,
       freight_value::DOUBLE AS freight_value, price::DOUBLE + freight_value::DOUBLE AS total_amount,
       payment_value, payment_type, avg_installments, order_status, purchased AS purchase_timestamp,
       delivered AS delivered_date, promised AS order_estimated_delivery_date, review_score, delivery_days,
       if(delivered > promised, 1, 0) AS delay_flag, if(delivered <= promised, 1, 0) AS on_time_flag
FROM reviewed_lines LEFT JOIN paid USING (order_id)
