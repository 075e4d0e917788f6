-- The statuses that an order may have.
SELECT unnest([
    'created', 'approved', 'invoiced', 'processing', 'shipped', 'delivered', 'canceled',
    'unavailable'
]) AS status
