-- The preset slices; null means no restriction.
SELECT * FROM (
    VALUES ('all', NULL, NULL, NULL, NULL),
           ('state', '2023-03', '2024-06', 'KA', NULL),
           ('category', NULL, NULL, NULL, 'kites_gliders'),
           ('both', '2023-03', '2024-06', 'KA', 'kites_gliders')
) AS presets (slice, month_from, month_to, chosen_state, chosen_category)
