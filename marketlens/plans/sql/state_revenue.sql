-- States ranked by revenue.
SELECT member AS customer_state, orders, customers, revenue,
       (revenue / orders)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_order_value,
       dense_place AS state_rank
FROM item_sales
WHERE dimension = 'state'
