-- The orders of each slice.
SELECT slice, order_id, month, state, customer_unique_id, revenue, item_count FROM slice_members
