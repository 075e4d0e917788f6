-- The first ten ranks from either end; a null revenue counts as the highest.
SELECT segment,
       rank() OVER (
           PARTITION BY segment
           ORDER BY direction * units_sold, direction * ifnull(revenue::DOUBLE, 'infinity')
       ) AS rank,
       product_id, category_name, units_sold, orders, revenue, average_price
FROM (
    SELECT *, unnest(['best_selling', 'worst_selling']) AS segment, unnest([-1, 1]) AS direction
    FROM item_sales JOIN named_products ON dimension = 'product' AND member = product_id
)
QUALIFY rank <= 10
