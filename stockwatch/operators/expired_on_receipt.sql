-- Receipts already past expiry on the day they arrive.
WITH accepted AS (
  SELECT r.* FROM stock_receipts r
  WHERE r.product_id IN (SELECT product_id FROM products)
    AND r.batch_number IS NOT NULL AND r.manufacturing_date IS NOT NULL AND r.quantity IS NOT NULL
    AND r.warehouse_location IS NOT NULL AND r.received_date IS NOT NULL
    AND length(r.batch_number) <= 50 AND length(r.warehouse_location) <= 50
    AND (r.status IS NULL OR upper(trim(r.status)) IN ('AVAILABLE', 'RESERVED', 'EXPIRED', 'DAMAGED', 'SOLD'))
),
ids AS (
  SELECT seq, CAST((SELECT COALESCE(max(inventory_id), 0) FROM inventory)
                   + row_number() OVER (ORDER BY seq) AS BIGINT) AS inventory_id
  FROM accepted
)
SELECT a.seq, a.product_id, a.batch_number, a.expiry_date, a.changed_at, 'EXPIRY' AS alert_type,
       'CRITICAL' AS severity,
       'EXPIRED: ' || p.product_name || ' (Batch: ' || a.batch_number || ') expired on '
         || strftime(a.expiry_date, '%Y-%m-%d') AS message,
       'Remove this batch immediately. Dispose properly.' AS recommended_action
FROM accepted a JOIN products p ON p.product_id = a.product_id
WHERE a.expiry_date IS NOT NULL AND a.expiry_date < CAST(a.changed_at AT TIME ZONE 'UTC' AS DATE)
