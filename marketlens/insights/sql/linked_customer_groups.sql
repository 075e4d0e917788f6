-- Everyone that a person can reach through shared review ids.
WITH RECURSIVE authors AS (
    SELECT DISTINCT review_id, customer_unique_id AS person
    FROM ratings JOIN buyer_orders USING (order_id)
),
links AS (
    SELECT a.person, b.person AS other
    FROM authors AS a JOIN authors AS b ON a.review_id = b.review_id AND a.person <> b.person
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.person, links.other FROM reachable JOIN links ON links.person = reachable.other
)
SELECT person AS customer_unique_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY ALL
