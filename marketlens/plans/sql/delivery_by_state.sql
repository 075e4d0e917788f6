-- Delivery time and lateness per state.
SELECT customer_state, count(delivery_days) AS delivered_orders,
       mean(delivery_days)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_delivery_days,
       count(nullif(is_delayed, false)) AS delayed_orders,
       (delayed_orders / nullif(delivered_orders, 0))::DECIMAL(30, 9)::DECIMAL(20, 4)
           AS delayed_rate
FROM sold_orders
GROUP BY 1
