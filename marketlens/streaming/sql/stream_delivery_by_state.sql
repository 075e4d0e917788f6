-- Delivery figures of the current orders per state.
SELECT customer_state, count(*) AS orders, count(days) AS delivered_orders,
       mean(days)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_delivery_days,
       count(if(order_estimated_delivery_date < arrived, 1, NULL)) AS delayed_orders
FROM (
    SELECT DISTINCT *, order_delivered_customer_date AS arrived,
           date_sub('day', order_purchase_timestamp, arrived) AS days
    FROM current_orders JOIN customers USING (customer_id)
    WHERE (order_status IN ('canceled', 'unavailable')) IS NOT TRUE
)
GROUP BY ALL
