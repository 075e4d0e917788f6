-- The ten leading states per slice, whatever state the slice chooses.
SELECT slice, state, sum(price)::DECIMAL(20, 2) AS revenue
FROM slice_candidates
GROUP BY slice, state
QUALIFY row_number() OVER (PARTITION BY slice ORDER BY revenue DESC, state) <= 10
