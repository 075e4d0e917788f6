-- Sales that were delivered, not before their purchase, and how many days that took.
SELECT order_id, exact_days AS actual_days, bought >= '2024-05-01' AS is_held_out
FROM buyer_orders
WHERE is_commercial_order AND exact_days >= 0
