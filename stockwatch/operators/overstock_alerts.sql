-- February is a cold month: SUMMER products holding more units than their policy maximum.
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
SELECT p.product_id, pos.total_quantity, policy.max_stock, 'OVERSTOCK' AS alert_type, 'WARNING' AS severity,
       'OVERSTOCK: ' || p.product_name || ' has ' || pos.total_quantity || ' units in storage.' AS message,
       'Review storage costs. Consider promotions or reduce future orders.' AS recommended_action
FROM products p JOIN pos ON pos.product_id = p.product_id JOIN policy ON policy.product_id = p.product_id
WHERE upper(trim(p.seasonality)) = 'SUMMER' AND policy.max_stock IS NOT NULL
  AND pos.total_quantity > policy.max_stock
