-- Coded item facts.
SELECT order_idx, idx AS category_idx, seller_idx,
       price::DOUBLE AS price, item.freight::DOUBLE AS freight
FROM extract_items AS item
JOIN numbered_orders USING (order_id)
JOIN extract_dictionaries ON dimension = 'category' AND value = category
JOIN extract_sellers ON id = seller_id
