-- Each review once.
SELECT DISTINCT * FROM order_reviews
