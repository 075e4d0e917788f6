-- Coded payment facts.
SELECT order_idx, month_idx, payment_type, installments, payment_value::DOUBLE AS payment_value
FROM extract_payments JOIN numbered_orders USING (order_id)
