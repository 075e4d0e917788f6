-- Each review counted in the seven windows that hold its answer.
SELECT window_start, count(*) AS reviews,
       mean(review_score)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_review_score,
       count_if(review_score <= 2)::BIGINT AS negative_reviews,
       (negative_reviews / reviews)::DECIMAL(30, 9)::DECIMAL(20, 4) AS negative_rate
FROM (
    SELECT review_score, review_answer_timestamp::DATE - unnest(range(7))::INT AS window_start
    FROM ratings
    WHERE review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
)
GROUP BY 1
