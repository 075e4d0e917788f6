-- What each state of the history earned in the three months that followed it.
WITH sales AS (SELECT *, ifnull(customer_state, '') AS state FROM sold_orders)
SELECT state, order_month, ifnull(sum(revenue), 0) AS actual_revenue
FROM (
    SELECT DISTINCT state, make_date(2024, unnest([7, 8, 9]), 1) AS order_month
    FROM sales WHERE sales.order_month < '2024-07-01'
)
LEFT JOIN sales USING (state, order_month)
GROUP BY ALL
