-- Each seller and product of a sale, with the mean score of that sale.
SELECT seller_id, product_id, mean(review_score) AS score
FROM (SELECT DISTINCT order_id, seller_id, product_id FROM order_items)
JOIN timed_orders USING (order_id)
JOIN ratings USING (order_id)
WHERE is_commercial_order
    AND seller_id IS NOT NULL AND product_id IS NOT NULL AND review_score IS NOT NULL
GROUP BY order_id, seller_id, product_id
