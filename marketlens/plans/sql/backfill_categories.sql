-- Listed categories, plus the names that are needed but not listed.
SELECT DISTINCT *, false AS added FROM product_categories
UNION ALL
SELECT name, name, true
FROM (
    (SELECT product_category_name AS name FROM fill_blank_category UNION SELECT 'unknown')
    EXCEPT
    SELECT product_category_name FROM product_categories
)
