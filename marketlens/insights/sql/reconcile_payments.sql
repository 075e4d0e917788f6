-- Orders whose charges and payments do not balance.
SELECT order_id, order_status,
       ifnull(sum(charge), 0)::DECIMAL(20, 2) AS amount_due,
       ifnull(sum(credit), 0)::DECIMAL(20, 2) AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(20, 2) AS difference,
       CASE WHEN count(charge) = 0 THEN 'no_items'
            WHEN count(credit) = 0 THEN 'no_payments'
            ELSE if(difference < 0, 'underpaid', 'overpaid')
       END AS finding
FROM timed_orders
JOIN (
    SELECT order_id, ifnull(price, 0) + ifnull(freight_value, 0) AS charge FROM units
    UNION ALL BY NAME
    SELECT order_id, ifnull(payment_value, 0) AS credit FROM paid
) USING (order_id)
GROUP BY order_id, order_status
HAVING difference <> 0
