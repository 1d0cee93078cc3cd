SELECT created.order_id, created.batch_id AS order_batch, created.line_no AS order_line,
       paid.batch_id AS payment_batch, paid.line_no AS payment_line, payment_value,
       trunc((epoch_us(paid.arrived_at) - epoch_us(created.arrived_at)) / 1e6)::BIGINT AS wait_seconds
FROM (SELECT DISTINCT * FROM cleaned_orders WHERE order_id IS NOT NULL AND order_status = 'created') created
LEFT JOIN (SELECT DISTINCT * FROM cleaned_payments) paid
    ON paid.order_id = created.order_id
    AND paid.arrived_at BETWEEN created.arrived_at - INTERVAL 1 HOUR AND created.arrived_at + INTERVAL 48 HOURS
