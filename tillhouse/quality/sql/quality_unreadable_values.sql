SELECT table_name, column_name, batch_id, count(*) AS total_rows, count(*) - count(cell) AS null_values,
       count(cell) FILTER (NOT readable) AS unreadable_values, min(cell) FILTER (NOT readable) AS least_unreadable
FROM converted_values
GROUP BY ALL
