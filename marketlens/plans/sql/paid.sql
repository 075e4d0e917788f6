-- Each payment once.
SELECT DISTINCT * FROM order_payments
