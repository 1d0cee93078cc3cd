SELECT * EXCLUDE (line_no, arrived_at)
FROM cleaned_payments
WHERE batch_id = 'live_stream'
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY line_no DESC) = 1
