-- The months from the first to the last purchase.
SELECT month_idx::INT AS month_idx,
       strftime(period_start + to_months(month_idx::INT), '%Y-%m') AS month,
       period_start, period_end
FROM (
    SELECT *, unnest(range(date_diff('month', period_start, period_end) + 1)) AS month_idx
    FROM (
        SELECT min(bought)::DATE AS period_start, max(bought)::DATE AS period_end FROM timed_orders
    )
)
