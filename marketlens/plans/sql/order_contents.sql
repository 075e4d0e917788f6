-- Orders of known customers, with the values of their items, payments and reviews as lists.
SELECT *,
       ARRAY(SELECT product_id FROM units WHERE order_id = head.order_id) AS product_ids,
       ARRAY(SELECT price FROM units WHERE order_id = head.order_id) AS prices,
       ARRAY(SELECT freight_value FROM units WHERE order_id = head.order_id) AS freights,
       ARRAY(SELECT payment_value FROM paid WHERE order_id = head.order_id) AS amounts,
       ARRAY(SELECT payment_installments FROM paid WHERE order_id = head.order_id) AS plans,
       ARRAY(SELECT review_score FROM ratings WHERE order_id = head.order_id) AS scores
FROM buyer_orders AS head
