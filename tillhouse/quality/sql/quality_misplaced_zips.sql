WITH medians AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, quantile_disc(geolocation_lat, 0.5) AS median_lat,
           quantile_disc(geolocation_lng, 0.5) AS median_lng
    FROM raw_geolocation
    WHERE zip_code_prefix IS NOT NULL
    GROUP BY ALL
)
SELECT zip_code_prefix, median_lat, median_lng, 2 * 6371 * asin(sqrt(
           sin((radians(median_lat) - lat) / 2) ^ 2
           + cos(radians(median_lat)) * cos(lat) * sin((radians(median_lng) - lng) / 2) ^ 2
       )) AS shift_km
FROM medians LEFT JOIN zip_positions USING (zip_code_prefix)
WHERE abs(median_lat) <= 90 AND abs(median_lng) <= 180 AND (shift_km IS NULL OR shift_km > 25)
