-- Categories ranked by revenue.
SELECT member AS category_name, orders, units_sold, revenue,
       average_price AS average_product_price, place AS revenue_rank
FROM item_sales
WHERE dimension = 'category'
