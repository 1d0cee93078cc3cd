SELECT * FROM silver_orders WHERE order_id IS NOT NULL
