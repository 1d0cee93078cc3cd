WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id, line_no) AS place,
           place - row_number() OVER (PARTITION BY order_id, order_status ORDER BY batch_id, line_no) AS stretch
    FROM (SELECT DISTINCT order_id, order_status, batch_id, line_no, arrived_at FROM cleaned_orders)
    WHERE order_id IS NOT NULL
), periods AS (
    SELECT order_id, order_status, min(place) AS first_place, count(*) AS images,
           arg_min(arrived_at, place) AS valid_from
    FROM ordered
    GROUP BY order_id, order_status, stretch
)
SELECT order_id, (row_number() OVER in_order)::INTEGER AS period_no, order_status, images, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM periods
WINDOW in_order AS (PARTITION BY order_id ORDER BY first_place)
