-- The buyer state and exact days of every delivered sale.
SELECT ifnull(customer_state, '') AS state, exact_days
FROM buyer_orders
WHERE is_commercial_order AND exact_days IS NOT NULL
