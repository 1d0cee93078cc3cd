WITH stages(order_status, stage) AS (VALUES ('created', 1), ('approved', 2), ('shipped', 3), ('delivered', 4))
SELECT order_id, latest.order_status, arg_max(earlier.order_status, earlier.stage) AS furthest_status, latest.batch_id
FROM (SELECT * FROM silver_orders JOIN stages USING (order_status)) latest
JOIN (SELECT * FROM raw_orders JOIN stages USING (order_status)) earlier USING (order_id)
WHERE earlier.stage > latest.stage
GROUP BY ALL
