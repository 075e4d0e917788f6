-- Value and share of each payment type per slice.
SELECT *, payment_value / greatest(sum(payment_value) OVER (PARTITION BY slice), 1) AS share
FROM (
    SELECT slice, payment_type, sum(payment_value)::DECIMAL(20, 2) AS payment_value
    FROM slice_members JOIN extract_payments USING (order_id)
    GROUP BY ALL
)
