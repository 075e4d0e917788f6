-- Sales per person.
SELECT customer_unique_id, min(bought) AS first_order_at, max(bought) AS last_order_at,
       count(*) AS order_count,
       sum(revenue)::DECIMAL(20, 2) AS customer_lifetime_value,
       mean(revenue)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_order_value,
       mean(items_count)::DECIMAL(30, 9)::DECIMAL(12, 2) AS average_basket_size
FROM (SELECT *, order_purchase_timestamp AS bought FROM sold_orders)
GROUP BY ALL
