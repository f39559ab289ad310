-- AVAILABLE batches with stock expiring 1 to 60 days after 2025-02-01.
SELECT i.inventory_id, i.product_id, CAST(i.expiry_date - DATE '2025-02-01' AS INTEGER) AS days_to_expiry,
       'EXPIRY' AS alert_type, 'WARNING' AS severity,
       'NEARING EXPIRY: ' || p.product_name || ' (Batch: ' || i.batch_number || ') expires in '
         || CAST(i.expiry_date - DATE '2025-02-01' AS INTEGER) || ' days.' AS message,
       'Priority sale needed. Consider markdown.' AS recommended_action
FROM inventory i JOIN products p ON p.product_id = i.product_id
WHERE upper(trim(i.status)) = 'AVAILABLE' AND i.quantity > 0
  AND i.expiry_date - DATE '2025-02-01' BETWEEN 1 AND 60
