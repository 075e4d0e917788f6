-- Typed rows of the loadable review files.
SELECT file_name, fields[1] AS review_id, fields[2] AS order_id,
       try_cast(fields[3] AS INT) AS review_score,
       fields[4] AS review_comment_title, fields[5] AS review_comment_message,
       try_cast(fields[6] AS TIMESTAMP) AS review_creation_date,
       try_cast(fields[7] AS TIMESTAMP) AS review_answer_timestamp
FROM review_records JOIN csv_file_audit USING (dataset, file_name)
WHERE loadable AND record_no <> 0
