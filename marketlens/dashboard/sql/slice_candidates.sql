-- Items in each slice's months and category, and whether they are in its state too.
SELECT slice, item.*, month, state, (state = chosen_state) IS NOT FALSE AS in_state
FROM extract_items AS item
JOIN extract_orders USING (order_id)
JOIN slice_choices
    ON (month BETWEEN month_from AND month_to AND category = chosen_category) IS NOT FALSE
