-- Orders with impossible dates.
SELECT DISTINCT
    order_id,
    order_purchase_timestamp IS NULL AS missing_purchase,
    (order_purchase_timestamp > order_delivered_customer_date) IS TRUE AS delivered_before_purchase,
    (date_diff('day', order_purchase_timestamp, order_estimated_delivery_date) < 0) IS TRUE
        AS estimate_before_purchase
FROM market_orders
WHERE missing_purchase OR delivered_before_purchase OR estimate_before_purchase
