-- Every raw item row with its amounts read.
SELECT order_id, order_item_id, product_id, seller_id,
       TRY_CAST(
           regexp_extract(COLUMNS(['price', 'freight_value']), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
           AS DOUBLE
       ),
       batch_id, line_no, arrived_at AT TIME ZONE 'UTC' AS arrived_at
FROM raw_order_items
