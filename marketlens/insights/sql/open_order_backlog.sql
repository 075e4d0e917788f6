-- Every day of the period, held against every sale.
WITH spans AS (
    SELECT bought::DATE AS opened, order_estimated_delivery_date::DATE AS due,
           if(order_delivered_customer_date < bought, bought, order_delivered_customer_date)::DATE
               AS closed
    FROM timed_orders
    WHERE is_commercial_order AND bought IS NOT NULL
        AND (closed IS NOT NULL OR order_status IS DISTINCT FROM 'delivered')
),
days AS (
    SELECT unnest(generate_series(min(opened), max(ifnull(closed, opened)), INTERVAL 1 DAY))::DATE
        AS day
    FROM spans
)
SELECT day,
       count(*) FILTER (opened = day) AS placed_orders,
       count(*) FILTER (closed = day) AS delivered_orders,
       count(*) FILTER (closed IS NULL OR closed > day) AS open_orders,
       count(*) FILTER ((closed IS NULL OR closed > day) AND due <= day) AS overdue_orders
FROM days JOIN spans ON opened <= day
GROUP BY day
