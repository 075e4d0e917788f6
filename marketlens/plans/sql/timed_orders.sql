-- Each order once, with what follows from its status and times.
SELECT DISTINCT
    *,
    order_purchase_timestamp AS bought,
    make_date(year(bought), month(bought), 1) AS order_month,
    (epoch_us(order_delivered_customer_date) - epoch_us(bought)) / 86400e6 AS exact_days,
    trunc(exact_days)::BIGINT AS delivery_days,
    order_estimated_delivery_date < order_delivered_customer_date AS is_delayed,
    (order_status IN ('canceled', 'unavailable')) IS NOT TRUE AS is_commercial_order
FROM market_orders
