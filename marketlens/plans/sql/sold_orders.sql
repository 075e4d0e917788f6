-- Order totals of sales.
SELECT * FROM order_summary WHERE is_commercial_order
