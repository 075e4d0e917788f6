-- Recency, orders and value of each identified buyer.
SELECT customer_unique_id, max(max(day)) OVER () - max(day) AS recency_days,
       count(*) AS order_count, sum(revenue) AS lifetime_value
FROM (SELECT *, order_purchase_timestamp::DATE AS day FROM sold_orders)
WHERE day IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY 1
