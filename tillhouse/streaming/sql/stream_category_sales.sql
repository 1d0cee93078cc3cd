SELECT coalesce(product_category_name_english, 'unknown') AS category, seller_state, count(*) AS units,
       coalesce(sum(price::DECIMAL(20, 2)), 0)::DOUBLE AS revenue
FROM silver_order_items
LEFT JOIN silver_products USING (product_id)
LEFT JOIN silver_sellers USING (seller_id)
GROUP BY ALL
