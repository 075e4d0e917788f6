-- Enriched items of sales.
SELECT * FROM order_items_enriched WHERE is_commercial_order
