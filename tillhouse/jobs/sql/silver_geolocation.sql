SELECT geolocation_zip_code_prefix,
       avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng,
       first(geolocation_city ORDER BY line_no) AS geolocation_city,
       first(geolocation_state ORDER BY line_no) AS geolocation_state
FROM raw_geolocation
GROUP BY ALL
