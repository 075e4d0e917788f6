-- Rows whose key repeats or is incomplete.
SELECT constraint_name,
       (
           SELECT coalesce(sum(copies), 0)::BIGINT
           FROM key_copies
           WHERE rule = constraint_name AND (copies > 1 OR list_count(key) < len(key))
       ) AS violating_rows
FROM unnest([
    'pk_customers', 'pk_sellers', 'pk_product_categories', 'pk_products', 'pk_orders',
    'pk_order_items', 'pk_order_payments', 'pk_order_reviews', 'pk_geolocation'
]) AS rules (constraint_name)
