WITH placed_sellers AS (
    SELECT lat, lng
    FROM silver_sellers JOIN zip_positions ON zip_code_prefix = seller_zip_code_prefix
    WHERE seller_id IS NOT NULL
), measured AS (
    SELECT zip_code_prefix, (
        SELECT list(2 * 6371 * asin(sqrt(least(
            sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ^ 2, 1
        ))))
        FROM placed_sellers b
    ) AS distances
    FROM zip_positions a
)
SELECT zip_code_prefix, coalesce(len([km FOR km IN distances IF km <= 100]), 0) AS sellers_nearby,
       list_min(distances) AS nearest_km
FROM measured
