-- Each row of the order feed once, with its faults.
SELECT DISTINCT
    update_id, order_id, received_at,
    (
        order_purchase_timestamp IS NULL
        OR order_purchase_timestamp > order_delivered_customer_date
        OR date_diff('day', order_purchase_timestamp, order_estimated_delivery_date) < 0
    ) IS TRUE AS bad_dates,
    (order_status NOT IN (SELECT status FROM allowed_statuses)) IS TRUE AS bad_status,
    customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
        AS unknown_customer
FROM order_updates
