WITH purchases AS (
    SELECT product_id, customer_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM sold_lines
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY product_id, customer_id
    QUALIFY buyers >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING similarity >= 0.25
