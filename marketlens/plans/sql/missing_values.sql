-- All rows less those that have a value.
UNPIVOT (
    SELECT
        count(*) - count(order_approved_at) AS "orders.order_approved_at",
        count(*) - count(order_delivered_customer_date) AS "orders.order_delivered_customer_date",
        (
            SELECT count(*) FROM order_reviews
            WHERE regexp_matches(review_comment_message, '[^ ]') IS NOT TRUE
        ) AS "reviews.review_comment_message",
        (
            SELECT count(*) FROM products
            WHERE (product_category_name SIMILAR TO ' *|unknown') IS NOT FALSE
        ) AS "products.product_category_name"
    FROM market_orders
) ON COLUMNS(*) INTO NAME check_name VALUE missing_rows
