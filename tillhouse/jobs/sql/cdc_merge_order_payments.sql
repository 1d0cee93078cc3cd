WITH stored AS (SELECT * FROM silver_order_payments WHERE batch_id <> 'live_stream')
SELECT * FROM stored ANTI JOIN latest_live_payments USING (order_id, payment_sequential)
UNION ALL
SELECT live.* FROM latest_live_payments live LEFT JOIN stored USING (order_id, payment_sequential)
