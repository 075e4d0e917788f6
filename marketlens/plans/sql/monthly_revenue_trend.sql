-- Every month between the first and last sale, next to its two neighbours.
WITH filled AS (
    SELECT order_month, count(order_id) AS orders,
           ifnull(sum(revenue), 0)::DECIMAL(20, 2) AS revenue,
           ifnull(avg(revenue), 0)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_order_value
    FROM (
        SELECT unnest(ifnull(
            generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH), [NULL]
        ))::DATE AS order_month
        FROM sold_orders
    )
    LEFT JOIN sold_orders USING (order_month)
    GROUP BY order_month
)
SELECT this.*, earlier.revenue AS previous_month_revenue, later.revenue AS next_month_revenue,
       (this.revenue - earlier.revenue)::DECIMAL(20, 2) AS revenue_mom_change,
       CASE WHEN revenue_mom_change IS NULL THEN 'first_month'
            WHEN revenue_mom_change > 0 THEN 'growth'
            WHEN revenue_mom_change < 0 THEN 'decline'
            ELSE 'flat' END AS revenue_trend
FROM filled AS this
LEFT JOIN filled AS earlier ON date_diff('month', earlier.order_month, this.order_month) = 1
LEFT JOIN filled AS later ON date_diff('month', this.order_month, later.order_month) = 1
