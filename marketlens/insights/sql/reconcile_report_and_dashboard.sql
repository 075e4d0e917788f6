-- The same orders as seen by the order view, the item view and the dashboard.
SELECT order_month,
       count(*) AS report_orders, sum(revenue)::DECIMAL(20, 2) AS report_revenue,
       count(itemised) AS matched_orders,
       ifnull(sum(itemised), 0)::DECIMAL(20, 2) AS matched_revenue,
       count(shown) AS dashboard_orders, ifnull(sum(shown), 0)::DECIMAL(20, 2) AS dashboard_revenue,
       count_if(items_count = 0)::BIGINT AS orders_without_items
FROM sold_orders
LEFT JOIN (SELECT order_id, ifnull(sum(price), 0) AS itemised FROM sold_items GROUP BY ALL)
    USING (order_id)
LEFT JOIN (SELECT order_id, revenue AS shown FROM extract_orders) USING (order_id)
GROUP BY ALL
