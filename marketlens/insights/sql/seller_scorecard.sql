-- Sales, lateness and reviews per seller.
SELECT seller_id, sum(quantity)::BIGINT AS units_sold, sum(earned)::DECIMAL(20, 2) AS revenue,
       rank() OVER (ORDER BY sum(earned) DESC) AS revenue_rank, count(*) AS orders,
       mean(is_delayed::INT)::DECIMAL(30, 9)::DECIMAL(20, 4) AS delayed_rate,
       mean(avg_review_score)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_review_score,
       mean((avg_review_score <= 2)::INT)::DECIMAL(30, 9)::DECIMAL(20, 4) AS negative_rate
FROM (
    SELECT seller_id, order_id, count(*) AS quantity, ifnull(sum(price), 0) AS earned
    FROM sold_items
    GROUP BY ALL
)
JOIN order_summary USING (order_id)
GROUP BY seller_id
