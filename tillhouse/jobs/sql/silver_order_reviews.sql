SELECT * EXCLUDE (line_no)
FROM cleaned_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY batch_id DESC, line_no DESC) = 1
