-- A live row outranks the batch rows of its key, except that a null key keeps one row of each kind.
SELECT * EXCLUDE (line_no)
FROM cleaned_reviews
QUALIFY row_number() OVER (
    PARTITION BY review_id, review_id IS NULL AND batch_id = 'live_stream' ORDER BY batch_id DESC, line_no DESC
) = 1
