-- The first constraint that refuses each row of the feed.
SELECT update_id, order_id,
       CASE WHEN bad_dates THEN 'chk_orders_basic_dates'
            WHEN bad_status THEN 'chk_orders_status'
            WHEN order_id IN (SELECT order_id FROM market_orders) OR EXISTS (
                SELECT * FROM checked_updates
                WHERE order_id = arrival.order_id AND update_id < arrival.update_id
                    AND NOT (bad_dates OR bad_status OR unknown_customer)
            ) THEN 'pk_orders'
            WHEN unknown_customer THEN 'fk_orders_customer'
            ELSE 'inserted'
       END AS outcome
FROM checked_updates AS arrival
