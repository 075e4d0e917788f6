-- Numbers outside their range.
SELECT 'chk_order_items_values' AS constraint_name, count(*) AS violating_rows
FROM order_items WHERE order_item_id < 1 OR least(price, freight_value) < 0
UNION ALL
SELECT 'chk_order_payments_values', count(*)
FROM order_payments WHERE payment_sequential < 1 OR least(payment_installments, payment_value) < 0
UNION ALL
SELECT 'chk_order_reviews_score', count(*)
FROM order_reviews WHERE review_score < 1 OR review_score > 5
