-- Dated sales that have a score, and whether it is negative.
SELECT order_id, list_avg(scores) <= 2 AS is_negative, bought >= '2024-05-01' AS is_held_out
FROM order_contents
WHERE is_commercial_order AND is_held_out IS NOT NULL AND is_negative IS NOT NULL
