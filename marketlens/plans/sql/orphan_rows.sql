-- Rows whose parent is unknown or not given.
SELECT check_name,
       (SELECT count(*) FROM parent_lookups WHERE rule = foreign_key AND found IS NOT TRUE)
           AS orphan_rows
FROM (
    VALUES ('orders_without_customer', 'fk_orders_customer'),
           ('items_without_order', 'fk_order_items_order'),
           ('payments_without_order', 'fk_order_payments_order'),
           ('reviews_without_order', 'fk_order_reviews_order')
) AS checks (check_name, foreign_key)
