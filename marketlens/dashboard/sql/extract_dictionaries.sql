-- The numbered categories and states of the extracted items.
SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY value) - 1)::INT AS idx, value
FROM (
    SELECT 'category' AS dimension, category AS value FROM extract_items
    UNION
    SELECT 'state', ifnull(customer_state, '') FROM extract_items JOIN buyer_orders USING (order_id)
)
