-- Current orders, compared with those that were loaded.
SELECT *,
       CASE WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'inserted'
            WHEN order_id IN (
                SELECT order_id
                FROM (SELECT * FROM current_orders EXCEPT SELECT * FROM market_orders)
            ) THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM current_orders
