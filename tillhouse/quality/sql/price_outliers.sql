WITH priced AS (
    SELECT *, price::DECIMAL(22, 3) AS exact, median(price::DECIMAL(22, 3)) OVER per_product AS middle,
           count(*) OVER per_product AS n
    FROM silver_order_items
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    WINDOW per_product AS (PARTITION BY product_id)
)
SELECT order_id, order_item_id, product_id, price, middle::DOUBLE AS median_price,
       if(exact > middle, 'high', 'low') AS direction
FROM priced
WHERE n >= 5 AND middle > 0 AND (exact > 5 * middle OR 5 * exact < middle)
