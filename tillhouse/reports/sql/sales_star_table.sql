SELECT order_id, order_item_id, purchased::DATE AS purchase_date, order_status, product_id, category,
       customer_id, customer_city, customer_state, seller_id, seller_city, seller_state,
       price::DOUBLE AS price, freight_value::DOUBLE AS freight_value
FROM categorised_lines
LEFT JOIN silver_customers USING (customer_id)
LEFT JOIN silver_sellers USING (seller_id)
