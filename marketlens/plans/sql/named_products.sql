-- Products with the category name that reports show.
SELECT DISTINCT product_id, product_category_name,
       ifnull(product_category_name_english, product_category_name) AS category_name
FROM fill_blank_category LEFT JOIN product_categories USING (product_category_name)
