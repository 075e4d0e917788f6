-- The twelve leading categories per slice.
SELECT slice, category, sum(price)::DECIMAL(20, 2) AS revenue
FROM slice_items
GROUP BY slice, category
QUALIFY row_number() OVER (PARTITION BY slice ORDER BY revenue DESC, category) <= 12
