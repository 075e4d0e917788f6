-- Dated commercial orders that have a customer and an item.
SELECT order_id, bought AS purchased_at, strftime(bought, '%Y-%m') AS month,
       ifnull(customer_state, '') AS state, ifnull(customer_unique_id, '') AS customer_unique_id,
       ifnull(list_sum(prices), 0)::DECIMAL(20, 2) AS revenue,
       ifnull(list_sum(freights), 0)::DECIMAL(20, 2) AS freight,
       len(prices) AS item_count,
       exact_days::DECIMAL(30, 12)::DECIMAL(14, 4)::DOUBLE AS delivery_days,
       is_delayed::INT AS delayed,
       list_avg(scores)::DECIMAL(30, 9)::DECIMAL(14, 4)::DOUBLE AS review_score
FROM order_contents
WHERE is_commercial_order AND bought IS NOT NULL AND len(prices) > 0
