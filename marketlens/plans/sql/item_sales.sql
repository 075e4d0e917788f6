-- Sales figures at four grains, told apart by the dimension.
SELECT dimension, member,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers,
       count(*) AS units_sold,
       sum(price)::DECIMAL(20, 2) AS revenue,
       avg(price)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_price,
       rank() OVER by_revenue AS place,
       dense_rank() OVER by_revenue AS dense_place
FROM (
    SELECT *, unnest(['category', 'state', 'seller', 'product']) AS dimension,
           unnest([category_name, customer_state, seller_id, product_id]) AS member
    FROM sold_items
)
GROUP BY dimension, member
WINDOW by_revenue AS (PARTITION BY dimension ORDER BY sum(price) DESC NULLS FIRST)
