-- Items of commercial orders, with defaults for display.
SELECT DISTINCT order_id, order_item_id,
       if(listed.product_category_name IS NULL, source, ifnull(product_category_name_english, ''))
           AS category,
       ifnull(seller_id, '') AS seller_id, ifnull(price, 0) AS price,
       ifnull(freight_value, 0) AS freight
FROM (
    SELECT units.*, ifnull(nullif(product_category_name, ''), 'unknown') AS source
    FROM units JOIN timed_orders USING (order_id) LEFT JOIN products USING (product_id)
    WHERE is_commercial_order
)
LEFT JOIN product_categories AS listed ON listed.product_category_name = source
