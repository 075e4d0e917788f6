-- Rows with a negative amount.
UNPIVOT (
    SELECT (SELECT count(*) FROM order_items WHERE price < 0) AS "order_items.price",
           (SELECT count(*) FROM order_items WHERE freight_value < 0)
               AS "order_items.freight_value",
           (SELECT count(*) FROM order_payments WHERE payment_value < 0)
               AS "order_payments.payment_value"
) ON COLUMNS(*) INTO NAME check_name VALUE invalid_rows
