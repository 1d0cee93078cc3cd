-- One row per field of each header and good record; a header's own cells and empty fields have no value.
SELECT file_id, line_no, is_header, titles, generate_subscripts(titles, 1)::INTEGER AS place, unnest(titles) AS title,
       unnest([nullif(if(is_header, '', field), '') FOR field IN fields]) AS cell
FROM judged_csv_lines
WHERE reason IS NULL AND titles IS NOT NULL
