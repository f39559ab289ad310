-- AVAILABLE batches with stock whose expiry date is before 2025-02-01.
SELECT i.inventory_id, i.product_id, i.expiry_date, 'EXPIRY' AS alert_type, 'CRITICAL' AS severity,
       'EXPIRED: ' || p.product_name || ' (Batch: ' || i.batch_number || ') expired on '
         || strftime(i.expiry_date, '%Y-%m-%d') || '.' AS message,
       'Remove from inventory immediately. Dispose properly.' AS recommended_action
FROM inventory i JOIN products p ON p.product_id = i.product_id
WHERE upper(trim(i.status)) = 'AVAILABLE' AND i.quantity > 0 AND i.expiry_date < DATE '2025-02-01'
