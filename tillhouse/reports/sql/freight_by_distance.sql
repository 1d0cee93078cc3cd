WITH measured AS (
    SELECT freight_value, delivery_days,
           sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2 AS haversine,
           2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS km
    FROM sold_lines
    LEFT JOIN silver_sellers USING (seller_id)
    LEFT JOIN silver_customers USING (customer_id)
    LEFT JOIN zip_positions a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_positions b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT (floor(km / 250) * 250)::INTEGER AS band_km, count(*) AS units, avg(km) AS avg_km,
       avg(freight_value)::DOUBLE AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM measured
GROUP BY ALL
