-- Scores by whole days of delivery, for orders of any status.
SELECT delivery_bucket, count(score) AS reviewed_orders,
       mean(score)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_review_score,
       count_if(score <= 2)::BIGINT AS negative_reviews
FROM (SELECT delivery_days, avg_review_score AS score FROM order_summary WHERE score IS NOT NULL)
ASOF JOIN delivery_buckets ON delivery_days <= bound
GROUP BY ALL
