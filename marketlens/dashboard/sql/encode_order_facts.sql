-- Coded order facts.
SELECT order_idx, month_idx, idx AS state_idx,
       dense_rank() OVER (ORDER BY debut) - 1 AS customer_idx,
       revenue::DOUBLE AS revenue, freight::DOUBLE AS freight,
       item_count, delivery_days, delayed, review_score
FROM (SELECT *, min(order_idx) OVER (PARTITION BY customer_unique_id) AS debut FROM numbered_orders)
JOIN extract_dictionaries ON dimension = 'state' AND value = state
