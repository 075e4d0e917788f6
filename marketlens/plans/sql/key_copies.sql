-- How often each primary key value was delivered.
SELECT rule, key, count(*) AS copies
FROM (
    SELECT 'pk_customers' AS rule, [customer_id] AS key FROM customers
    UNION ALL SELECT 'pk_sellers', [seller_id] FROM sellers
    UNION ALL SELECT 'pk_product_categories', [product_category_name] FROM product_categories
    UNION ALL SELECT 'pk_products', [product_id] FROM products
    UNION ALL SELECT 'pk_orders', [order_id] FROM market_orders
    UNION ALL SELECT 'pk_order_items', [order_id, order_item_id::TEXT] FROM order_items
    UNION ALL SELECT 'pk_order_payments', [order_id, payment_sequential::TEXT] FROM order_payments
    UNION ALL SELECT 'pk_order_reviews', [review_id, order_id] FROM order_reviews
)
GROUP BY ALL
