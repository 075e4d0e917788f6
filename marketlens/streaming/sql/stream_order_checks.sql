-- Faults in the order feed per day of arrival.
SELECT received_at::DATE AS received_date, count(*) AS updates,
       count(*) FILTER (bad_dates) AS bad_dates,
       count(*) FILTER (bad_status) AS bad_status,
       count(*) FILTER (unknown_customer) AS unknown_customer,
       count(*) FILTER (bad_dates OR bad_status OR unknown_customer) AS rejected,
       updates - rejected AS accepted
FROM checked_updates
GROUP BY 1
