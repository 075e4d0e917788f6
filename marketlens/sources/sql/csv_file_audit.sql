-- Records, bad records and verdict per file.
SELECT dataset, file_name, count(nullif(record_no, 0)) AS data_records, header_ok,
       count(*) FILTER (is_bad AND record_no <> 0) AS bad_records,
       min(record_no) FILTER (is_bad AND record_no <> 0) AS first_bad_record,
       header_ok AND bad_records = 0 AS loadable
FROM (SELECT * FROM review_records UNION ALL BY NAME SELECT * FROM item_records)
GROUP BY dataset, file_name, header_ok
