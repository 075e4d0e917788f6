-- Products, with 'unknown' for a category that has nothing but spaces.
SELECT DISTINCT * REPLACE (
    if(regexp_matches(product_category_name, '[^ ]'), product_category_name, 'unknown')
        AS product_category_name
)
FROM products
