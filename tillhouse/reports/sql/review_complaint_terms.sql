WITH worded AS (
    SELECT (review_score <= 2)::INTEGER AS bad,
           list_distinct(regexp_extract_all(lower(review_comment_title || ' ' || review_comment_message), '\p{L}+'))
               AS words
    FROM silver_order_reviews
    WHERE review_score BETWEEN 1 AND 5 AND len(words) > 0
)
SELECT word, count(*) AS review_count, sum(bad)::BIGINT AS bad_reviews,
       avg(bad) / (SELECT nullif(avg(bad), 0) FROM worded) AS lift
FROM (SELECT unnest(words) AS word, bad FROM worded)
GROUP BY word
HAVING count(*) >= 5
