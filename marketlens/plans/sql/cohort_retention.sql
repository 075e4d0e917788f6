-- Active persons per month of first purchase and months since.
WITH members AS (
    SELECT customer_unique_id, date_trunc('month', first_order_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_customers
    FROM customer_metrics
    WHERE customer_unique_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS month_number,
       cohort_customers, count(*) AS active_customers,
       (count(*) / cohort_customers)::DECIMAL(30, 9)::DECIMAL(20, 4) AS retention_rate
FROM members
JOIN (SELECT DISTINCT customer_unique_id, order_month FROM sold_orders) USING (customer_unique_id)
WHERE order_month IS NOT NULL
GROUP BY 1, 2, 3
