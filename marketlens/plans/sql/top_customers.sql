-- The first twenty persons by lifetime value; a rank is one more than the number ahead.
SELECT * EXCLUDE (first_order_at, last_order_at),
       (
           SELECT count(*) + 1 FROM customer_metrics
           WHERE customer_lifetime_value > leader.customer_lifetime_value
       ) AS clv_rank
FROM (
    SELECT * FROM customer_metrics ORDER BY -customer_lifetime_value, customer_unique_id LIMIT 20
) AS leader
