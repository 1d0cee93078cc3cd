SELECT seller_state, customer_state, count(*) AS shipments, count(*) FILTER (late) AS late_shipments,
       avg(delivery_days) AS avg_days,
       list_sort(list(delivery_days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(delivery_days))[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT DISTINCT order_id, seller_id, customer_id, delivery_days, delivered > promised AS late FROM sold_lines)
LEFT JOIN silver_sellers USING (seller_id)
LEFT JOIN silver_customers USING (customer_id)
WHERE delivery_days IS NOT NULL
GROUP BY seller_state, customer_state
