-- Each person's earliest month.
SELECT customer_unique_id, min(month) AS cohort_month FROM extract_orders GROUP BY ALL
