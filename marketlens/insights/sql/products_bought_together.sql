-- Every pair in every basket, counted.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM units JOIN timed_orders USING (order_id)
        WHERE is_commercial_order AND product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
