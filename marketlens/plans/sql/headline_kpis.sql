-- Figures over all sales; buyers are counted only if they are identified.
WITH buyers AS (SELECT * FROM customer_metrics WHERE customer_unique_id IS NOT NULL)
SELECT sum(revenue)::DECIMAL(20, 2) AS revenue, count(*) AS orders,
       mean(revenue)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_order_value,
       (SELECT count(*) FROM buyers) AS customers,
       (SELECT count(*) FROM buyers WHERE order_count >= 2) AS repeat_customers,
       (SELECT mean((order_count >= 2)::INT) FROM buyers)::DECIMAL(30, 9)::DECIMAL(20, 4)
           AS customer_retention_rate,
       mean(delivery_days)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_delivery_time_days,
       mean(avg_review_score)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_review_score
FROM sold_orders
