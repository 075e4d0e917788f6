-- Every sale next to all earlier sales of its seller and their reviews.
WITH sales AS (
    SELECT DISTINCT order_id, seller_id, bought, is_delayed,
           order_delivered_customer_date AS delivered
    FROM timed_orders JOIN units USING (order_id)
    WHERE bought IS NOT NULL AND seller_id IS NOT NULL
)
SELECT sale.order_id, sale.seller_id, sale.bought AS purchased_at,
       count(DISTINCT earlier.order_id) AS prior_orders,
       count(DISTINCT earlier.order_id) FILTER (earlier.delivered < sale.bought)
           AS prior_deliveries,
       count(DISTINCT earlier.order_id)
           FILTER (earlier.delivered < sale.bought AND earlier.is_delayed) AS prior_delayed,
       count(review_score) AS prior_reviews,
       avg(review_score)::DECIMAL(30, 9)::DECIMAL(12, 2) AS prior_review_score
FROM sales AS sale
LEFT JOIN sales AS earlier ON earlier.seller_id = sale.seller_id AND earlier.bought < sale.bought
LEFT JOIN ratings ON ratings.order_id = earlier.order_id AND review_answer_timestamp < sale.bought
GROUP BY ALL
