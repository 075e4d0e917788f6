-- The orders of each slice, with the amounts of their passing items.
SELECT *
FROM (
    SELECT slice, order_id, sum(price) AS passing_price, sum(freight) AS passing_freight
    FROM slice_items
    GROUP BY ALL
)
JOIN extract_orders USING (order_id)
