-- Units and different products per order, by month.
SELECT order_month,
       mean(items_count)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_basket_size,
       mean(distinct_products)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_distinct_products
FROM sold_orders
GROUP BY ALL
