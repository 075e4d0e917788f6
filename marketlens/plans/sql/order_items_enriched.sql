-- Items whose order, customer, product and seller all exist.
SELECT order_id, order_item_id, order_status, order_purchase_timestamp, order_month,
       customer_unique_id, customer_state, customer_city, product_id, category_name,
       seller_id, seller_state, seller_city, price, freight_value, is_commercial_order
FROM units
JOIN buyer_orders USING (order_id)
JOIN named_products USING (product_id)
JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)
