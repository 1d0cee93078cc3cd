WITH fates AS (
    SELECT batch_id, price, CASE
        WHEN row_number() OVER (PARTITION BY batch_id, line_no) > 1 THEN 'copy'
        WHEN rank() OVER (PARTITION BY order_id, order_item_id ORDER BY batch_id DESC, line_no DESC) > 1
            THEN 'superseded'
        WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'in_gold'
        ELSE 'no_order'
    END AS fate
    FROM cleaned_items
)
SELECT batch_id, fate, count(*) AS row_count, count(*) - count(price) AS unpriced_rows,
       coalesce(sum(price::DECIMAL(20, 2)), 0)::DOUBLE AS price_total
FROM fates
GROUP BY ALL
