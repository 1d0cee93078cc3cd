SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       customer_state, customer_city, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT seller_id) AS seller_count,
       count(*) AS units, coalesce(sum(price), 0)::DOUBLE AS revenue
FROM sold_lines LEFT JOIN silver_customers USING (customer_id)
GROUP BY ROLLUP (customer_state, customer_city)
