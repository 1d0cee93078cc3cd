-- A live row outranks the batch rows of its key, except that a key containing null keeps one row of each kind.
SELECT * EXCLUDE (line_no, arrived_at)
FROM cleaned_items
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id, (order_id IS NULL OR order_item_id IS NULL) AND batch_id = 'live_stream'
    ORDER BY batch_id DESC, line_no DESC
) = 1
