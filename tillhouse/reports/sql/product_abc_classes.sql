WITH ranked AS (
    SELECT product_id, sum(price) AS takings, row_number() OVER best_first AS position,
           sum(takings) OVER best_first AS so_far, sum(takings) OVER () AS total
    FROM sold_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING takings > 0
    WINDOW best_first AS (ORDER BY sum(price) DESC, product_id)
)
SELECT product_id, takings::DOUBLE AS revenue, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 5 * (so_far - takings) < 4 * total THEN 'A'
            WHEN 20 * (so_far - takings) < 19 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
