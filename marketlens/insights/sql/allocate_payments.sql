-- Each payment type's cents, shared among an order's items by largest remainders.
WITH weighted AS (
    SELECT *, greatest((ifnull(price, 0) + ifnull(freight_value, 0)) * 100, 0)::HUGEINT AS own,
           CASE WHEN sum(own) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE own END AS weight
    FROM units
    WHERE order_id IN (SELECT order_id FROM market_orders)
), amounts AS (
    SELECT order_id, ifnull(nullif(payment_type, ''), 'unknown') AS kind,
           (sum(ifnull(payment_value, 0)) * 100)::HUGEINT AS amount
    FROM paid
    GROUP BY ALL
), shares AS (
    SELECT *, abs(amount) * weight // sum(weight) OVER payment AS share,
           abs(amount) * weight % sum(weight) OVER payment AS remainder
    FROM weighted JOIN amounts USING (order_id)
    WINDOW payment AS (PARTITION BY order_id, kind)
)
SELECT order_id, order_item_id, kind AS payment_type, product_id, seller_id,
       ((sign(amount) * (share + (
           row_number() OVER (payment ORDER BY remainder DESC, order_item_id)
               <= abs(amount) - sum(share) OVER payment
       )::INT))::DECIMAL(20, 0) * 0.01)::DECIMAL(20, 2) AS paid_value
FROM shares
WINDOW payment AS (PARTITION BY order_id, kind)
