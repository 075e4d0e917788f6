-- Activity in months 0 to 8 for the fourteen earliest cohorts of each slice.
SELECT slice, cohort_month, count(*) AS cohort_size,
       mean((0 IN ages)::INT) AS m0, mean((1 IN ages)::INT) AS m1, mean((2 IN ages)::INT) AS m2,
       mean((3 IN ages)::INT) AS m3, mean((4 IN ages)::INT) AS m4, mean((5 IN ages)::INT) AS m5,
       mean((6 IN ages)::INT) AS m6, mean((7 IN ages)::INT) AS m7, mean((8 IN ages)::INT) AS m8
FROM (
    SELECT slice, cohort_month, customer_unique_id,
           list(date_diff('month', strptime(cohort_month, '%Y-%m'), purchased_at)) AS ages
    FROM slice_members JOIN first_purchase_month USING (customer_unique_id)
    GROUP BY ALL
)
GROUP BY slice, cohort_month
QUALIFY row_number() OVER (PARTITION BY slice ORDER BY cohort_month) <= 14
