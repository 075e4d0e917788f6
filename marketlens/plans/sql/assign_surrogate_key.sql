-- Samples numbered in the order of their values, nulls last.
SELECT row_number() OVER (
           ORDER BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
                    geolocation_city, geolocation_state
       ) AS geolocation_id,
       *
FROM geolocation
