-- Every raw payment row with its type standardised and its numbers read.
SELECT order_id, payment_sequential,
       CASE payment_type WHEN 'not_defined' THEN 'unknown' ELSE payment_type END AS payment_type,
       TRY_CAST(regexp_extract(payment_installments, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS payment_installments,
       TRY_CAST(regexp_extract(payment_value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
           AS payment_value,
       batch_id, line_no, arrived_at AT TIME ZONE 'UTC' AS arrived_at
FROM raw_order_payments
