-- The zip prefixes with valid mean coordinates, in radians.
SELECT geolocation_zip_code_prefix AS zip_code_prefix, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
FROM silver_geolocation
WHERE zip_code_prefix IS NOT NULL AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
