-- Each record's fields, null for a bare empty one. The list is null if the quoting is broken.
SELECT dataset, file_name, record_no,
       if(
           array_to_string(pieces, '') = text,
           [
               if(piece LIKE '"%', replace(piece[2:-3], '""', '"'), nullif(piece[:-2], ''))
               FOR piece IN pieces
           ],
           NULL
       ) AS fields
FROM (
    SELECT *,
           if(record_no = 0 AND unicode(record_text) = 65279, record_text[2:], record_text) || ','
               AS text,
           regexp_extract_all(text, '(("[^"]*")+|[^",]*),') AS pieces
    FROM csv_records
)
