-- Mean score by fractional delivery days per slice.
SELECT slice, delivery_bucket, mean(review_score) AS avg_review, count(*) AS orders
FROM slice_members ASOF JOIN delivery_buckets ON delivery_days <= bound
WHERE review_score IS NOT NULL
GROUP BY ALL
