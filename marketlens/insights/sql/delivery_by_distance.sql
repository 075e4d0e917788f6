-- Shipments per 250 km between the median points of the two postal prefixes.
WITH places AS (
    SELECT geolocation_zip_code_prefix AS prefix,
           radians(list_sort(list(geolocation_lat))[(count(*) + 1) // 2]) AS lat,
           radians(list_sort(list(geolocation_lng))[(count(*) + 1) // 2]) AS lng
    FROM (SELECT DISTINCT * FROM geolocation WHERE geolocation_lat + geolocation_lng IS NOT NULL)
    GROUP BY 1
)
SELECT (250 * floor(2 * 6371 / 250 * asin(sqrt(
           sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2
       ))))::INT AS band_km,
       count(*) AS shipments, mean(exact_days) AS average_delivery_days,
       count(nullif(is_delayed, false)) AS delayed_shipments
FROM (SELECT DISTINCT order_id, sellers.* FROM units JOIN sellers USING (seller_id))
JOIN buyer_orders USING (order_id)
LEFT JOIN places AS a ON a.prefix = seller_zip_code_prefix
LEFT JOIN places AS b ON b.prefix = customer_zip_code_prefix
WHERE is_commercial_order AND exact_days IS NOT NULL
GROUP BY 1
