-- Decommissioning every product that products or inventory names: unknown, blocked or deleted.
WITH listed AS (
  SELECT DISTINCT product_id FROM (SELECT product_id FROM products UNION ALL SELECT product_id FROM inventory)
  WHERE product_id IS NOT NULL
),
blocked AS (
  SELECT DISTINCT product_id FROM transactions WHERE product_id IS NOT NULL
  UNION
  SELECT DISTINCT i.product_id FROM transactions t JOIN inventory i ON i.inventory_id = t.inventory_id
)
SELECT l.product_id,
       CASE WHEN l.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown'
            WHEN l.product_id IN (SELECT product_id FROM blocked WHERE product_id IS NOT NULL) THEN 'blocked'
            ELSE 'deleted' END AS outcome
FROM listed l
