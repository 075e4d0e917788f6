-- Each order's versions that differ from the one before, with their periods.
WITH versions AS (
    SELECT DISTINCT * FROM market_orders
    UNION ALL BY NAME
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM (
        SELECT *, row(customer_id, order_status, order_purchase_timestamp, order_approved_at,
                      order_delivered_carrier_date, order_delivered_customer_date,
                      order_estimated_delivery_date) AS state
        FROM versions
    )
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
)
SELECT order_id, row_number() OVER timeline AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current,
       customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM changes
WINDOW timeline AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
