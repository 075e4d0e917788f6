-- The twelve leading sellers per slice.
SELECT slice, seller_id, state, city, sum(price)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT order_id) AS orders
FROM slice_items JOIN extract_sellers ON id = seller_id
GROUP BY slice, seller_id, state, city
QUALIFY row_number() OVER (PARTITION BY slice ORDER BY revenue DESC, seller_id) <= 12
