WITH per_day AS (
    SELECT purchased::DATE AS purchase_date, count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count, count(*) AS units,
           coalesce(sum(price), 0) AS takings, coalesce(sum(freight_value), 0)::DOUBLE AS freight
    FROM sold_lines
    WHERE purchased IS NOT NULL
    GROUP BY ALL
)
SELECT purchase_date, order_count, customer_count, units, takings::DOUBLE AS revenue, freight,
       takings::DOUBLE / order_count AS revenue_per_order,
       (sum(takings) OVER (ORDER BY purchase_date RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS revenue_7d,
       (sum(takings) OVER (ORDER BY purchase_date))::DOUBLE AS revenue_to_date
FROM per_day
