-- Each day on which a person bought, held against all their earlier ones.
WITH purchases AS (
    SELECT DISTINCT customer_unique_id, bought::DATE AS day
    FROM buyer_orders WHERE is_commercial_order
),
repeats AS (
    SELECT min(later.day - earlier.day) AS gap, count(*) AS earlier_purchases
    FROM purchases AS later JOIN purchases AS earlier USING (customer_unique_id)
    WHERE earlier.day < later.day
    GROUP BY customer_unique_id, later.day
)
SELECT CASE
           WHEN gap > 365 THEN '366+'
           WHEN gap > 180 THEN '181-365'
           WHEN gap > 90 THEN '091-180'
           WHEN gap > 30 THEN '031-090'
           WHEN gap > 7 THEN '008-030'
           ELSE '001-007'
       END AS gap_days,
       count(*) AS repeat_purchases,
       count(*) FILTER (earlier_purchases = 1) AS second_purchases,
       (sum(count(*)) OVER (ORDER BY min(gap)) / sum(count(*)) OVER ())
           ::DECIMAL(30, 9)::DECIMAL(20, 4) AS cumulative_share
FROM repeats
GROUP BY 1
