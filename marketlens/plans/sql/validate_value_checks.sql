-- All eight value rules.
SELECT * FROM validate_state_codes
UNION ALL SELECT * FROM validate_domains
UNION ALL SELECT * FROM validate_ranges
UNION ALL
SELECT 'chk_orders_basic_dates', count(*)
FROM market_orders JOIN validate_order_dates USING (order_id)
