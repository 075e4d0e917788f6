-- One row per delivered row and foreign key: true if the parent exists, null for a null key.
SELECT 'fk_orders_customer' AS rule, customer_id IN (SELECT customer_id FROM customers) AS found
FROM market_orders
UNION ALL
SELECT 'fk_order_items_order', order_id IN (SELECT order_id FROM market_orders) FROM order_items
UNION ALL
SELECT 'fk_order_items_product', product_id IN (SELECT product_id FROM products) FROM order_items
UNION ALL
SELECT 'fk_order_items_seller', seller_id IN (SELECT seller_id FROM sellers) FROM order_items
UNION ALL
SELECT 'fk_order_payments_order', order_id IN (SELECT order_id FROM market_orders)
FROM order_payments
UNION ALL
SELECT 'fk_order_reviews_order', order_id IN (SELECT order_id FROM market_orders)
FROM order_reviews
UNION ALL
SELECT 'fk_products_category',
       product_category_name IN (SELECT product_category_name FROM backfill_categories)
FROM fill_blank_category
