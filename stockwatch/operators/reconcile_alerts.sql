-- One critical alert per detected gap on a known product.
WITH pos AS (
  SELECT p.product_id,
         CAST(COALESCE(SUM(CAST(i.quantity AS BIGINT) - i.reserved_quantity), 0) AS BIGINT) AS total_available,
         CAST(COALESCE(SUM(CAST(i.quantity AS BIGINT)), 0) AS BIGINT) AS total_quantity
  FROM products p
  LEFT JOIN inventory i ON i.product_id = p.product_id AND upper(trim(i.status)) = 'AVAILABLE'
  GROUP BY p.product_id
),
recon AS (
  SELECT c.count_id, c.product_id, p.product_name, CAST(COALESCE(pos.total_available, 0) AS BIGINT) AS system_count,
         c.physical_count
  FROM stock_counts c LEFT JOIN products p ON p.product_id = c.product_id
  LEFT JOIN pos ON pos.product_id = c.product_id
),
judged AS (
  SELECT *, abs(system_count - physical_count) > 5 AS _flag FROM recon
)
SELECT j.count_id, j.product_id, 'DISCREPANCY' AS alert_type, 'CRITICAL' AS severity,
       'INVENTORY DISCREPANCY: ' || j.product_name || ' System: ' || j.system_count || ', Physical: '
         || j.physical_count AS message,
       'Immediate investigation required. Check for theft, damage, or misplacement.' AS recommended_action,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS created_at
FROM judged j JOIN products p ON p.product_id = j.product_id
WHERE j._flag
