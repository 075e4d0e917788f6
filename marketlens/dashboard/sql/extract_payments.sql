-- Payments of the extracted orders.
SELECT order_id, payment_sequential, month,
       ifnull(nullif(payment_type, ''), 'unknown') AS payment_type,
       ifnull(payment_installments, 0) AS installments, ifnull(payment_value, 0) AS payment_value
FROM paid JOIN extract_orders USING (order_id)
