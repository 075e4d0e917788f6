-- Review records bound by position, each with its verdict.
SELECT dataset, file_name, record_no, true AS header_ok, fields,
       (
           len(fields) = 7
           AND (fields[3] SIMILAR TO '-?[0-9]{1,9}') IS NOT FALSE
           AND list_bool_and([
               time IS NOT DISTINCT FROM try_cast(time[:19] AS TIMESTAMP)::TEXT
               AND (time SIMILAR TO '[0-9 :-]{19}') IS NOT FALSE
               FOR time IN fields[6:7]
           ])
       ) IS NOT TRUE AS is_bad
FROM csv_fields
WHERE dataset = 'order_reviews'
