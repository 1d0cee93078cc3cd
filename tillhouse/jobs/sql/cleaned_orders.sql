-- Every raw order row with its five times read.
SELECT order_id, customer_id, order_status,
       TRY_CAST(
           regexp_extract(
               COLUMNS('^order_.*_(timestamp|at|date)$'),
               '^\s*(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)\s*$', 1
           ) AS TIMESTAMPTZ
       ) AT TIME ZONE 'UTC',
       batch_id, line_no, arrived_at AT TIME ZONE 'UTC' AS arrived_at
FROM raw_orders
