WITH files AS (
    SELECT file_id, coalesce(any_value(titles), []) AS found, count(*) - 1 AS lines_affected,
           ['order_id', 'order_item_id', 'product_id', 'seller_id', 'price', 'freight_value'] AS expected
    FROM judged_csv_lines
    GROUP BY file_id
), compared AS (
    SELECT *, list_sort([title FOR title IN expected IF NOT list_contains(found, title)]) AS absent,
           list_sort(list_distinct([title FOR title IN found IF title <> '' AND NOT list_contains(expected, title)]))
               AS added,
           [list_position(found, title) FOR title IN expected IF list_contains(found, title)] AS places
    FROM files
)
SELECT file_id, coalesce(array_to_string(absent, ','), '') AS missing_columns,
       coalesce(array_to_string(added, ','), '') AS added_columns, places <> list_sort(places) AS reordered,
       lines_affected
FROM compared
WHERE len(absent) + len(added) > 0 OR reordered
