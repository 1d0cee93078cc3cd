-- Rebuilds the sold lines as of each delivery, and compares each rebuild with the one before.
WITH deliveries AS (
    SELECT unnest(['batch_1', 'batch_2', 'batch_3', 'batch_4', 'live_stream']) AS as_of
), items_then AS (
    SELECT * FROM cleaned_items JOIN deliveries ON batch_id <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id, order_item_id ORDER BY batch_id DESC, line_no DESC) = 1
), orders_then AS (
    SELECT * FROM cleaned_orders JOIN deliveries ON batch_id <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY batch_id DESC, line_no DESC) = 1
), books AS (
    SELECT as_of, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS units,
           sum(price::DECIMAL(20, 2)) AS takings
    FROM items_then JOIN orders_then USING (as_of, order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
), filled AS (
    SELECT purchase_month, as_of, coalesce(units, 0) AS units, coalesce(takings, 0) AS takings
    FROM (SELECT purchase_month, min(as_of) AS opened FROM books GROUP BY ALL)
    JOIN deliveries ON opened <= as_of
    LEFT JOIN books USING (purchase_month, as_of)
)
SELECT purchase_month, as_of AS batch_id, units - lag(units, 1, 0) OVER in_turn AS units_change,
       (takings - lag(takings, 1, 0) OVER in_turn)::DOUBLE AS revenue_change, takings::DOUBLE AS revenue
FROM filled
WINDOW in_turn AS (PARTITION BY purchase_month ORDER BY as_of)
QUALIFY units_change <> 0 OR revenue_change <> 0
