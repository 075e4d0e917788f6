-- One row of totals per order.
SELECT order_id, order_status, order_purchase_timestamp, order_month,
       customer_unique_id, customer_state,
       len(prices) AS items_count,
       len(list_distinct(product_ids)) AS distinct_products,
       ifnull(list_sum(prices), 0)::DECIMAL(20, 2) AS revenue,
       ifnull(list_sum(freights), 0)::DECIMAL(20, 2) AS freight_value,
       ifnull(list_sum(amounts), 0)::DECIMAL(20, 2) AS payment_value,
       list_max(plans) AS max_installments,
       -- DuckDB divides in floating point. Going through nine places restores an exact half.
       list_avg(scores)::DECIMAL(30, 9)::DECIMAL(12, 2) AS avg_review_score,
       list_min(scores) AS min_review_score,
       delivery_days, is_delayed, is_commercial_order
FROM order_contents
