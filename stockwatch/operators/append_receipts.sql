-- Accepted receipts as inventory rows with defaults and new ids.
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
SELECT a.seq, ids.inventory_id, a.product_id, a.batch_number, a.manufacturing_date, a.expiry_date, a.quantity,
       COALESCE(a.reserved_quantity, 0) AS reserved_quantity,
       a.quantity - COALESCE(a.reserved_quantity, 0) AS available_quantity,
       a.warehouse_location, a.received_date, a.last_physical_count,
       COALESCE(upper(trim(a.status)), 'AVAILABLE') AS status, a.changed_at AS created_at, a.changed_at AS updated_at
FROM accepted a JOIN ids ON ids.seq = a.seq
