-- Ids that were delivered more than once.
SELECT check_name, count(key) AS duplicated_keys
FROM key_copies
JOIN (
    VALUES ('pk_customers', 'customers.customer_id'), ('pk_orders', 'orders.order_id'),
           ('pk_products', 'products.product_id')
) AS checks (rule, check_name) USING (rule)
WHERE copies > 1
GROUP BY ALL
