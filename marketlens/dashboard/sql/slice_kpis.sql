-- Headline figures per slice.
SELECT slice, count(order_id) AS orders,
       ifnull(sum(passing_price), 0)::DECIMAL(20, 2) AS revenue,
       ifnull(sum(passing_freight), 0)::DECIMAL(20, 2) AS freight,
       ifnull(mean(passing_price), 0)::DOUBLE AS aov,
       count(if(visit = 1, 1, NULL)) AS customers,
       count(if(visit = 2, 1, NULL)) / greatest(customers, 1) AS retention,
       ifnull(mean(delivery_days), 0) AS avg_delivery,
       ifnull(mean(delayed), 0) AS delayed_rate,
       ifnull(mean(review_score), 0) AS avg_review,
       ifnull(mean((review_score <= 2)::INT), 0) AS negative_rate,
       ifnull(mean(item_count), 0) AS basket_size
FROM slice_choices
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY slice, customer_unique_id) AS visit FROM slice_members
) USING (slice)
GROUP BY slice
