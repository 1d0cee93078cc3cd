SELECT * EXCLUDE (line_no, arrived_at)
FROM cleaned_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, line_no DESC) = 1
