-- The first twenty sellers by revenue.
SELECT DISTINCT seller_id, seller_state, seller_city, orders, units_sold, revenue,
       place AS seller_rank
FROM item_sales JOIN sellers ON dimension = 'seller' AND member = seller_id
ORDER BY seller_rank, seller_id
LIMIT 20
