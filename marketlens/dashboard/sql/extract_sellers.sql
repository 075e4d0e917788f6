-- The numbered sellers of the extracted items.
SELECT DISTINCT dense_rank() OVER (ORDER BY id) - 1 AS seller_idx, id,
       if(seller_id IS NULL, 'NA', ifnull(seller_state, '')) AS state,
       if(seller_id IS NULL, 'unknown', ifnull(seller_city, '')) AS city
FROM (SELECT seller_id AS id FROM extract_items) LEFT JOIN sellers ON seller_id = id
