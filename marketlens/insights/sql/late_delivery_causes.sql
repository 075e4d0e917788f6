-- Late sales per month, by the first step that missed its date.
WITH late AS (
    SELECT *,
           (SELECT max(shipping_limit_date) FROM units WHERE order_id = head.order_id) AS deadline,
           date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS days,
           list_avg(scores)::DECIMAL(30, 9)::DECIMAL(12, 2) AS score
    FROM order_contents AS head
    WHERE is_commercial_order AND is_delayed
)
SELECT order_month,
       CASE
           WHEN order_estimated_delivery_date::DATE < bought::DATE THEN 'impossible_estimate'
           WHEN order_approved_at > deadline THEN 'late_approval'
           WHEN deadline IS NULL OR order_delivered_carrier_date IS NULL THEN 'unknown'
           WHEN order_delivered_carrier_date > deadline THEN 'late_dispatch'
           ELSE 'slow_transit'
       END AS cause,
       count(*) AS late_orders,
       mean(days)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_days_late,
       mean(score)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_review_score,
       (count(*) / sum(count(*)) OVER (PARTITION BY order_month))::DECIMAL(30, 9)::DECIMAL(20, 4)
           AS share_of_month
FROM late
GROUP BY 1, 2
