-- Each person's spending in a month, beside that of the month before.
WITH spending AS (
    SELECT customer_unique_id AS person, order_month, sum(revenue) AS spent,
           order_month = min(order_month) OVER (PARTITION BY person) AS is_first
    FROM sold_orders WHERE order_month IS NOT NULL
    GROUP BY 1, 2
),
carried AS (SELECT person, (order_month + INTERVAL 1 MONTH)::DATE AS month, spent FROM spending),
pairs AS (
    SELECT ifnull(order_month, month) AS order_month,
           ifnull(carried.spent, 0) AS earlier, ifnull(spending.spent, 0) AS later,
           CASE
               WHEN ifnull(spending.person, carried.person) IS NULL THEN 'unidentified'
               WHEN is_first THEN 'new'
               WHEN carried.spent IS NULL THEN 'returning'
               WHEN spending.spent IS NULL THEN 'lapsed'
               ELSE 'retained'
           END AS kind
    FROM spending FULL JOIN carried
        ON order_month = month AND spending.person IS NOT DISTINCT FROM carried.person
)
SELECT order_month, sum(earlier)::DECIMAL(20, 2) AS previous_revenue,
       sum(if(kind = 'new', later, 0))::DECIMAL(20, 2) AS new_change,
       sum(if(kind = 'returning', later, 0))::DECIMAL(20, 2) AS returning_change,
       sum(if(kind = 'retained', later - earlier, 0))::DECIMAL(20, 2) AS retained_change,
       sum(if(kind = 'lapsed', -earlier, 0))::DECIMAL(20, 2) AS lapsed_change,
       sum(if(kind = 'unidentified', later - earlier, 0))::DECIMAL(20, 2) AS unidentified_change,
       sum(later)::DECIMAL(20, 2) AS revenue
FROM pairs
WHERE order_month <= (SELECT max(order_month) FROM spending)
GROUP BY order_month
