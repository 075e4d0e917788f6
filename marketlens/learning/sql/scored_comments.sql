-- Dated reviews with a valid score and a message, and whether they are negative.
SELECT review_id, order_id, review_score <= 2 AS is_negative,
       review_creation_date >= '2024-05-01' AS is_held_out
FROM ratings
WHERE review_score IN (1, 2, 3, 4, 5) AND is_held_out IS NOT NULL
    AND regexp_matches(review_comment_message, '[^ ]')
