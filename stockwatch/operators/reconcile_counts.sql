-- Each physical count against the system's available units; gaps over 5 are flagged.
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
SELECT count_id, product_id, product_name, system_count, physical_count,
       CAST(CASE WHEN _flag THEN system_count - physical_count ELSE 0 END AS BIGINT) AS difference,
       CASE WHEN _flag THEN 'DISCREPANCY_DETECTED' ELSE 'RECONCILED' END AS status
FROM judged
