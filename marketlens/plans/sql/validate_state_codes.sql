-- States that are not two capital letters.
SELECT 'chk_customers_state' AS constraint_name, count(*) AS violating_rows
FROM customers WHERE customer_state NOT SIMILAR TO '[A-Z][A-Z]'
UNION ALL
SELECT 'chk_sellers_state', count(*) FROM sellers WHERE seller_state NOT SIMILAR TO '[A-Z][A-Z]'
