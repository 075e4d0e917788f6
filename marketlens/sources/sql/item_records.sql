-- Item records with their fields put in table order by the header, each with its verdict.
WITH bound AS (
    SELECT record.*, header.fields AS names,
           [
               'order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date',
               'price', 'freight_value'
           ] AS wanted
    FROM csv_fields AS record
    LEFT JOIN (SELECT * FROM csv_fields WHERE record_no = 0) AS header USING (dataset, file_name)
    WHERE dataset = 'order_items'
)
SELECT dataset, file_name, record_no,
       (list_sort([name FOR name IN names IF name IN wanted]) = list_sort(wanted)) IS TRUE
           AS header_ok,
       [ifnull(fields[list_position(names, name)], '') FOR name IN wanted] AS texts,
       (
           header_ok
           AND len(fields) = len(names)
           AND texts[2] SIMILAR TO '-?[0-9]{1,9}'
           AND texts[5] SIMILAR TO '([0-9 :-]{19})?'
           AND texts[5] = ifnull(try_cast(texts[5] AS TIMESTAMP)::TEXT, '')
           AND texts[6] SIMILAR TO '-?[0-9]{1,9}([.][0-9][0-9]?)?'
           AND texts[7] SIMILAR TO '-?[0-9]{1,9}([.][0-9][0-9]?)?'
       ) IS NOT TRUE AS is_bad
FROM bound
