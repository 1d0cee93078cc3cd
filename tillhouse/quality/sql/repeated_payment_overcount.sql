WITH payments AS (
    SELECT order_id, coalesce(payment_value::DECIMAL(20, 2), 0) AS amount,
           row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY batch_id DESC, line_no DESC) > 1
               AS is_surplus
    FROM cleaned_payments
    WHERE order_id IN (SELECT order_id FROM sold_lines)
)
SELECT order_id, count(*) FILTER (is_surplus) AS surplus_rows, sum(amount)::DOUBLE AS reported,
       sum(if(is_surplus, 0, amount))::DOUBLE AS paid, sum(if(is_surplus, amount, 0))::DOUBLE AS overcount
FROM payments
GROUP BY order_id
HAVING surplus_rows > 0
