-- Products below their reorder point, as of the daily check.
WITH pos AS (
  SELECT p.product_id,
         CAST(COALESCE(SUM(CAST(i.quantity AS BIGINT) - i.reserved_quantity), 0) AS BIGINT) AS total_available,
         CAST(COALESCE(SUM(CAST(i.quantity AS BIGINT)), 0) AS BIGINT) AS total_quantity
  FROM products p
  LEFT JOIN inventory i ON i.product_id = p.product_id AND upper(trim(i.status)) = 'AVAILABLE'
  GROUP BY p.product_id
), policy AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY reorder_id) AS _rn FROM reorder_points
  ) WHERE _rn = 1
)
SELECT p.product_id, pos.total_available, policy.reorder_point,
       'LOW_STOCK' AS alert_type, 'CRITICAL' AS severity,
       'LOW STOCK: ' || p.product_name || ' has only ' || pos.total_available || ' units available.' AS message,
       'Order ' || (policy.reorder_point - pos.total_available) || ' units immediately.' AS recommended_action
FROM products p JOIN pos ON pos.product_id = p.product_id JOIN policy ON policy.product_id = p.product_id
WHERE policy.reorder_point IS NOT NULL AND pos.total_available < policy.reorder_point
