-- Extracted orders with their own code and that of their month.
SELECT *, row_number() OVER (ORDER BY purchased_at, order_id) - 1 AS order_idx
FROM extract_orders JOIN extract_calendar USING (month)
