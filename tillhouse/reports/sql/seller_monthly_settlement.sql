WITH bills AS (
    SELECT order_id, seller_id, date_trunc('month', purchased)::DATE AS purchase_month,
           (100 * (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0)))::HUGEINT AS bill
    FROM sold_lines
    GROUP BY ALL
), weighted AS (
    SELECT bills.*, (100 * coalesce(paid, 0)::DECIMAL(20, 2))::HUGEINT AS paid,
           if(max(bill) OVER (PARTITION BY order_id) > 0, greatest(bill, 0), 1) AS weight
    FROM bills JOIN payment_reconciliation USING (order_id)
), cut AS (
    SELECT *, abs(paid) * weight // sum(weight) OVER own_order AS share,
           abs(paid) * weight % sum(weight) OVER own_order AS remainder
    FROM weighted
    WINDOW own_order AS (PARTITION BY order_id)
), shares AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, seller_id NULLS LAST)
                  <= abs(paid) - sum(share) OVER (PARTITION BY order_id) AS gets_a_cent
    FROM cut
)
SELECT seller_id, purchase_month, count(*) AS order_count, sum(bill) / 100 AS billed,
       sum(got) / 100 AS received, sum(got - bill) / 100 AS balance
FROM (SELECT *, sign(paid) * (share + gets_a_cent::INTEGER) AS got FROM shares)
GROUP BY ALL
