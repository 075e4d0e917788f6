-- Repeat buying and lifetime value over all persons.
SELECT count(order_count) AS customers,
       count(nullif(order_count, 1)) AS repeat_customers,
       mean((order_count >= 2)::INT)::DECIMAL(30, 9)::DECIMAL(20, 4) AS repeat_customer_rate,
       mean(worth)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_clv,
       max(worth) AS max_clv
FROM (SELECT order_count, customer_lifetime_value AS worth FROM customer_metrics)
