-- Unlisted statuses and payment types.
SELECT 'chk_orders_status' AS constraint_name, count(*) AS violating_rows
FROM market_orders WHERE order_status NOT IN (SELECT status FROM allowed_statuses)
UNION ALL
SELECT 'chk_order_payments_type', count(*)
FROM order_payments
WHERE payment_type NOT IN ('boleto', 'credit_card', 'debit_card', 'voucher', 'not_defined')
