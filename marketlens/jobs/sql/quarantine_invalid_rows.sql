-- Each row with three tests: a failed check, a missing parent, a parent that is set aside.
WITH bad_customers AS (
    SELECT customer_id FROM customers WHERE customer_state NOT SIMILAR TO '[A-Z][A-Z]'
),
bad_sellers AS (SELECT seller_id FROM sellers WHERE seller_state NOT SIMILAR TO '[A-Z][A-Z]'),
tested_orders AS (
    SELECT order_id, [
        order_status NOT IN (SELECT status FROM allowed_statuses),
        customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers),
        customer_id IN (SELECT * FROM bad_customers)
    ] AS tests
    FROM market_orders
)
SELECT DISTINCT table_name, row_id, sub_id,
       ['check', 'missing_parent', 'quarantined_parent'][list_position(tests, true)] AS reason
FROM (
    SELECT 'customers', customer_id, '', [true] FROM bad_customers
    UNION ALL SELECT 'sellers', seller_id, '', [true] FROM bad_sellers
    UNION ALL SELECT 'market_orders', order_id, '', tests FROM tested_orders
    UNION ALL
    SELECT 'order_items', order_id, order_item_id::TEXT, [
        order_item_id < 1 OR least(price, freight_value) < 0,
        tests IS NULL
            OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
            OR seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers),
        true IN tests OR seller_id IN (SELECT * FROM bad_sellers)
    ]
    FROM order_items LEFT JOIN tested_orders USING (order_id)
    UNION ALL
    SELECT 'order_payments', order_id, payment_sequential::TEXT, [
        payment_sequential < 1 OR least(payment_installments, payment_value) < 0
            OR payment_type NOT SIMILAR TO 'boleto|credit_card|debit_card|voucher|not_defined',
        tests IS NULL,
        true IN tests
    ]
    FROM order_payments LEFT JOIN tested_orders USING (order_id)
    UNION ALL
    SELECT 'order_reviews', order_id, review_id,
           [review_score < 1 OR review_score > 5, tests IS NULL, true IN tests]
    FROM order_reviews LEFT JOIN tested_orders USING (order_id)
) AS tested (table_name, row_id, sub_id, tests)
WHERE reason IS NOT NULL
