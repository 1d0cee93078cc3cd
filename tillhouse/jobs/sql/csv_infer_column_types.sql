WITH cells AS (
    SELECT *, regexp_extract(cell, '^\s*([+-]?\d+)\s*$', 1) AS digits,
           regexp_extract(cell, '^\s*(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)\s*$', 1)
               AS moment
    FROM csv_cells
)
SELECT file_id, place AS position, title AS column_name, count(cell) AS filled_values,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(digits AS INTEGER)) THEN 'int'
           WHEN count(TRY_CAST(digits AS BIGINT)) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')) THEN 'double'
           WHEN count(TRY_CAST(moment AS TIMESTAMPTZ)) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM cells
GROUP BY file_id, place, title
