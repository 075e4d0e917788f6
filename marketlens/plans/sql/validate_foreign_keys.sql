-- Rows that name a parent which does not exist.
SELECT constraint_name,
       (SELECT count(*) FROM parent_lookups WHERE rule = constraint_name AND NOT found)
           AS violating_rows
FROM unnest([
    'fk_products_category', 'fk_orders_customer', 'fk_order_items_order', 'fk_order_items_product',
    'fk_order_items_seller', 'fk_order_payments_order', 'fk_order_reviews_order'
]) AS rules (constraint_name)
