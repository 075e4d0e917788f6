-- Each item once.
SELECT DISTINCT * FROM order_items
