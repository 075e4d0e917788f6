-- Products by falling revenue, classed by how much was earned before each.
WITH ranked AS (
    SELECT product_id, category_name, count(*) AS units_sold,
           ifnull(sum(price), 0)::DECIMAL(20, 2) AS revenue, greatest(revenue, 0) AS earned,
           sum(earned) OVER (ORDER BY revenue DESC, product_id) AS so_far,
           sum(earned) OVER () AS whole
    FROM sold_items
    GROUP BY 1, 2
)
SELECT product_id, category_name, units_sold, revenue,
       (so_far / nullif(whole, 0))::DECIMAL(30, 12)::DECIMAL(20, 4) AS cumulative_share,
       CASE
           WHEN so_far - earned < 0.80 * whole THEN 'A'
           WHEN so_far - earned < 0.95 * whole THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM ranked
