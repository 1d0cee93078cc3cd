-- Every two products that share an order.
SELECT a.product_id AS product_a, b.product_id AS product_b, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) AS together
FROM basket_products a JOIN basket_products b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
