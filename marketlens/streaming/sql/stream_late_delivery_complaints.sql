-- Negative reviews of late orders, answered within 90 days of the purchase.
SELECT review_id, order_id, review_score, review_answer_timestamp AS answered_at,
       date_sub('day', order_estimated_delivery_date, order_delivered_customer_date) AS days_late
FROM ratings JOIN timed_orders USING (order_id)
WHERE review_score <= 2 AND is_delayed AND answered_at BETWEEN bought AND bought + INTERVAL 90 DAY
