WITH images AS (
    SELECT * FROM cleaned_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, batch_id = 'live_stream' ORDER BY batch_id DESC, line_no DESC) = 1
), compared AS (
    SELECT n.order_id, o.order_id IS NULL AS is_new, o.order_status AS old_status, n.order_status AS new_status,
           concat_ws(',',
               if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
               if(o.order_status IS DISTINCT FROM n.order_status, 'order_status', NULL),
               if(o.order_purchase_timestamp IS DISTINCT FROM n.order_purchase_timestamp,
                  'order_purchase_timestamp', NULL),
               if(o.order_approved_at IS DISTINCT FROM n.order_approved_at, 'order_approved_at', NULL),
               if(o.order_delivered_carrier_date IS DISTINCT FROM n.order_delivered_carrier_date,
                  'order_delivered_carrier_date', NULL),
               if(o.order_delivered_customer_date IS DISTINCT FROM n.order_delivered_customer_date,
                  'order_delivered_customer_date', NULL),
               if(o.order_estimated_delivery_date IS DISTINCT FROM n.order_estimated_delivery_date,
                  'order_estimated_delivery_date', NULL)
           ) AS differing
    FROM images n LEFT JOIN images o ON o.order_id = n.order_id AND o.batch_id <> 'live_stream'
    WHERE n.batch_id = 'live_stream'
)
SELECT order_id, CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS change_type,
       if(is_new, '', differing) AS changed_columns, old_status, new_status
FROM compared
