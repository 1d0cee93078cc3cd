WITH per_quarter AS (
    SELECT category, date_trunc('quarter', purchased)::DATE AS quarter_start, product_id, count(*) AS units,
           coalesce(sum(price), 0) AS takings
    FROM categorised_lines
    WHERE purchased IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT category, quarter_start, (row_number() OVER best_first)::INTEGER AS position, product_id, units,
       takings::DOUBLE AS revenue
FROM per_quarter
WINDOW best_first AS (PARTITION BY category, quarter_start ORDER BY takings DESC, units DESC, product_id)
QUALIFY row_number() OVER best_first <= 10
