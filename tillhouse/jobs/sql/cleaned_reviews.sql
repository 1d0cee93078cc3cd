-- Every raw review row with its score and times read and its comments filled.
SELECT review_id, order_id,
       TRY_CAST(regexp_extract(review_score, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS review_score,
       coalesce(review_comment_title, '') AS review_comment_title,
       coalesce(review_comment_message, '') AS review_comment_message,
       TRY_CAST(
           regexp_extract(
               COLUMNS(['review_creation_date', 'review_answer_timestamp']),
               '^\s*(\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)\s*$', 1
           ) AS TIMESTAMPTZ
       ) AT TIME ZONE 'UTC',
       batch_id, line_no
FROM raw_order_reviews
