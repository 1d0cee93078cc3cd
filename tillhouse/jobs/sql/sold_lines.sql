-- The latest items that have an order, with amounts as exact decimals.
SELECT order_id, order_item_id, customer_id, product_id, seller_id,
       item.price::DECIMAL(20, 2) AS price,
       item.freight_value::DECIMAL(20, 2) AS freight_value,
       item.price::DECIMAL(20, 2) + item.freight_value::DECIMAL(20, 2) AS total_amount,
       order_status,
       order_purchase_timestamp AS purchased,
       order_delivered_customer_date AS delivered,
       order_estimated_delivery_date AS promised,
       (delivered::DATE - purchased::DATE)::INTEGER AS delivery_days
FROM silver_order_items item JOIN silver_orders USING (order_id)
