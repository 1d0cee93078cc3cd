WITH bills AS (
    SELECT order_id, sum(amount::DECIMAL(20, 2)) AS total, count(amount) < count(*) AS has_gap
    FROM (SELECT order_id, unnest([price, freight_value]) AS amount FROM silver_order_items)
    GROUP BY ALL
), payments AS (
    SELECT order_id, sum(payment_value::DECIMAL(20, 2)) AS total, count(payment_value) < count(*) AS has_gap
    FROM (
        SELECT * FROM cleaned_payments
        QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY batch_id DESC, line_no DESC) = 1
    )
    GROUP BY ALL
)
SELECT order_id, bills.total::DOUBLE AS billed, payments.total::DOUBLE AS paid,
       (payments.total - bills.total)::DOUBLE AS difference,
       CASE WHEN bills.has_gap IS NULL THEN 'no_items'
            WHEN payments.has_gap IS NULL THEN 'no_payment'
            WHEN bills.has_gap OR payments.has_gap THEN 'incomplete'
            WHEN difference > 0 THEN 'overpaid'
            WHEN difference < 0 THEN 'underpaid'
            ELSE 'settled' END AS outcome
FROM bills FULL JOIN payments USING (order_id)
WHERE order_id IS NOT NULL
