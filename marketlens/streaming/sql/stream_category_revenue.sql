-- Units and revenue per month and category.
SELECT order_month, category_name, count(order_item_id) AS units_sold,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM sold_items
GROUP BY ALL
