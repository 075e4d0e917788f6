-- Each state's revenue per calendar month of the history, which a forecast has to beat.
SELECT ifnull(customer_state, '') AS state,
       sum(revenue) / (
           date_diff('month', min(min(order_month)) OVER (), max(max(order_month)) OVER ()) + 1
       ) AS revenue
FROM sold_orders
WHERE order_month < '2024-07-01'
GROUP BY 1
