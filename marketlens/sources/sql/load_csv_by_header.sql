-- Typed rows of the loadable item files.
SELECT file_name, texts[1] AS order_id, try_cast(texts[2] AS INT) AS order_item_id,
       texts[3] AS product_id, texts[4] AS seller_id,
       try_cast(texts[5] AS TIMESTAMP) AS shipping_limit_date,
       try_cast(texts[6] AS DECIMAL(12, 2)) AS price,
       try_cast(texts[7] AS DECIMAL(12, 2)) AS freight_value
FROM item_records JOIN csv_file_audit USING (dataset, file_name)
WHERE loadable AND record_no <> 0
