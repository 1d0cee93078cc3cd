WITH shipments AS (
    SELECT seller_id, order_id, purchased::DATE AS purchase_date, (delivered > promised)::INTEGER AS late, order_score,
           coalesce(sum(price), 0) AS takings
    FROM reviewed_lines
    WHERE seller_id IS NOT NULL AND purchased IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (seller_id, purchase_date)
       seller_id, purchase_date, count(*) OVER recent AS orders_90d, (sum(takings) OVER recent)::DOUBLE AS revenue_90d,
       avg(late) OVER recent AS late_share_90d, avg(order_score) OVER recent AS review_score_90d
FROM shipments
WINDOW recent AS (PARTITION BY seller_id ORDER BY purchase_date RANGE INTERVAL 89 DAYS PRECEDING)
