-- Orders, buyers and amounts for every combination of month, state and category.
SELECT month, state, category, sum(placed)::BIGINT AS orders, count(*) AS customers,
       count(nullif(placed, 1)) AS repeat_customers,
       sum(spent)::DECIMAL(20, 2) AS revenue, sum(shipping)::DECIMAL(20, 2) AS freight
FROM (
    SELECT month, state, category, count(DISTINCT order_id) AS placed,
           sum(price) AS spent, sum(item.freight) AS shipping
    FROM extract_items AS item JOIN extract_orders USING (order_id)
    GROUP BY customer_unique_id, CUBE (month, state, category)
)
GROUP BY ALL
