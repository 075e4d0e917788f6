-- A delivery belongs to the bucket with the lowest bound that is not below its days.
SELECT * FROM (
    VALUES ('00-03 days', 3), ('04-07 days', 7), ('08-14 days', 14), ('15-30 days', 30),
           ('31+ days', 'infinity'::DOUBLE)
) AS buckets (delivery_bucket, bound)
