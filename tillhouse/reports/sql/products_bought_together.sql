SELECT product_a, product_b, together, together / baskets_a AS confidence_a, together / baskets_b AS confidence_b,
       together * (SELECT count(DISTINCT order_id) FROM basket_products) / (baskets_a * baskets_b) AS lift
FROM product_pairs
WHERE together >= 3
