WITH cells AS (
    SELECT *, CASE WHEN list_position(titles, title) = place THEN title ELSE '' END AS taken_by,
           TRY_CAST(regexp_extract(cell, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS whole,
           TRY_CAST(regexp_extract(cell, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS amount
    FROM csv_cells
    WHERE NOT is_header
)
SELECT file_id, line_no,
       max(cell) FILTER (taken_by = 'order_id') AS order_id,
       max(whole) FILTER (taken_by = 'order_item_id') AS order_item_id,
       max(cell) FILTER (taken_by = 'product_id') AS product_id,
       max(cell) FILTER (taken_by = 'seller_id') AS seller_id,
       max(amount) FILTER (taken_by = 'price') AS price,
       max(amount) FILTER (taken_by = 'freight_value') AS freight_value,
       (count(cell) FILTER (
           taken_by NOT IN ('order_id', 'order_item_id', 'product_id', 'seller_id', 'price', 'freight_value')
       ))::INTEGER AS extra_values
FROM cells
GROUP BY file_id, line_no
