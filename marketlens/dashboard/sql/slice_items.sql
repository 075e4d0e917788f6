-- The items of each slice.
SELECT * EXCLUDE (month, state, in_state) FROM slice_candidates WHERE in_state
