WITH checked AS (
    SELECT order_id, unnest([
               if(order_purchase_timestamp IS NULL, 'no_purchase_time', NULL),
               if(order_purchase_timestamp > order_approved_at, 'approved_before_purchase', NULL),
               if(order_approved_at > order_delivered_carrier_date, 'carrier_before_approval', NULL),
               if(order_delivered_carrier_date > order_delivered_customer_date, 'delivered_before_carrier', NULL),
               if(order_purchase_timestamp > order_delivered_customer_date, 'delivered_before_purchase', NULL),
               if(order_status = 'delivered' AND order_delivered_customer_date IS NULL, 'delivered_without_time', NULL)
           ]) AS violation, order_status, batch_id
    FROM silver_orders
)
SELECT * FROM checked WHERE order_id IS NOT NULL AND violation IS NOT NULL
