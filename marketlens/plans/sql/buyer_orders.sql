-- Orders that have a customer record, with that record.
SELECT * FROM timed_orders JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
