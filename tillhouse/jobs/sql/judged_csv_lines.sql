-- Every staged line with its fields, its file's header names, and the reason to reject it, if any.
WITH split AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS bare,
           CASE WHEN regexp_full_match(',' || bare, '(,("([^"]|"")*"|[^",]*))+') THEN [
               if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(',' || bare, ',("([^"]|"")*"|[^",]*)', 1)
           ] END AS fields
    FROM staged_csv_lines
), headed AS (
    SELECT *, row_number() OVER in_file = 1 AS is_header, first(bare) OVER in_file AS header_text,
           first(CASE WHEN bare <> '' THEN [lower(trim(field, ' ')) FOR field IN fields] END) OVER in_file AS titles
    FROM split
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT *, CASE
    WHEN is_header THEN NULL
    WHEN titles IS NULL THEN 'bad_header'
    WHEN bare = '' THEN 'blank'
    WHEN bare = header_text THEN 'repeated_header'
    WHEN fields IS NULL THEN 'bad_quotes'
    WHEN len(fields) < len(titles) THEN 'too_few_fields'
    WHEN len(fields) > len(titles) THEN 'too_many_fields'
END AS reason
FROM headed
