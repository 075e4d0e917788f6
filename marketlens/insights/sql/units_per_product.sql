-- The exact number of units that each product sold.
SELECT product_id, count(*) AS units_sold
FROM units JOIN timed_orders USING (order_id)
WHERE is_commercial_order AND product_id IS NOT NULL
GROUP BY 1
