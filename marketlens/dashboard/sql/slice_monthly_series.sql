-- Revenue and orders for each calendar month of each slice.
SELECT slice, month, ifnull(sum(passing_price), 0)::DECIMAL(20, 2) AS revenue,
       count(order_id) AS orders
FROM slice_choices
JOIN extract_calendar ON (month BETWEEN month_from AND month_to) IS NOT FALSE
LEFT JOIN slice_members USING (slice, month)
GROUP BY ALL
