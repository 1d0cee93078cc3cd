-- Every value of a converted column, with whether the conversion can read it.
WITH cells AS (
    SELECT 'orders' AS table_name, batch_id, column_name, cell FROM raw_orders
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^order_.*_(timestamp|at|date)$')))
    UNION ALL
    SELECT 'order_items', batch_id, column_name, cell FROM raw_order_items
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (price, freight_value))
    UNION ALL
    SELECT 'order_payments', batch_id, column_name, cell FROM raw_order_payments
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (payment_installments, payment_value))
    UNION ALL
    SELECT 'order_reviews', batch_id, column_name, cell FROM raw_order_reviews
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (review_score, review_creation_date, review_answer_timestamp))
)
SELECT *,
       CASE WHEN column_name IN ('price', 'freight_value', 'payment_value') THEN 'cast_double'
            WHEN column_name IN ('payment_installments', 'review_score') THEN 'cast_int'
            ELSE 'to_timestamp' END AS conversion_action,
       CASE conversion_action
           WHEN 'cast_double' THEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
           WHEN 'cast_int' THEN TRY_CAST(regexp_extract(cell, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) IS NOT NULL
           ELSE TRY_CAST(
               regexp_extract(cell, '^\s*(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)\s*$', 1)
               AS TIMESTAMPTZ
           ) IS NOT NULL
       END AS readable
FROM cells
