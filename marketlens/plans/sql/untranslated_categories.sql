-- Categories that are shown under their source name.
SELECT product_category_name, count(product_id) AS products_count
FROM named_products
WHERE category_name = product_category_name
GROUP BY ALL
