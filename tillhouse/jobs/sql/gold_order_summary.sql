SELECT order_id, count(order_item_id) AS total_items, sum(price)::DOUBLE AS total_price,
       sum(freight_value)::DOUBLE AS total_freight, sum(total_amount)::DOUBLE AS total_amount,
       order_status, purchased AS purchase_date, delivered AS delivered_date, delivery_days
FROM sold_lines
GROUP BY ALL
