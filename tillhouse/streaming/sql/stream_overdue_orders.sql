WITH timed AS (SELECT *, (SELECT max(arrived_at) FROM cleaned_orders) AS clock FROM silver_orders)
SELECT order_id, order_status, order_estimated_delivery_date,
       (clock::DATE - order_estimated_delivery_date::DATE)::INTEGER AS days_overdue
FROM timed
WHERE order_id IS NOT NULL AND order_estimated_delivery_date < clock AND order_delivered_customer_date IS NULL
    AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
