WITH habits AS (
    SELECT customer_id, (max(max(purchased::DATE)) OVER () - max(purchased::DATE))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS frequency, coalesce(sum(total_amount), 0)::DOUBLE AS monetary
    FROM sold_lines
    WHERE customer_id IS NOT NULL AND purchased IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM habits
