-- Per product: available and on-hand units over AVAILABLE batches.
WITH pos AS (
  SELECT p.product_id,
         CAST(COALESCE(SUM(CAST(i.quantity AS BIGINT) - i.reserved_quantity), 0) AS BIGINT) AS total_available,
         CAST(COALESCE(SUM(CAST(i.quantity AS BIGINT)), 0) AS BIGINT) AS total_quantity
  FROM products p
  LEFT JOIN inventory i ON i.product_id = p.product_id AND upper(trim(i.status)) = 'AVAILABLE'
  GROUP BY p.product_id
)
SELECT * FROM pos
