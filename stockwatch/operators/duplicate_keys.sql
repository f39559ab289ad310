-- Key values declared unique that more than one row holds.
WITH dupes AS (
  SELECT 'products' AS table_name, 'product_id' AS key_column, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count FROM products WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'products', 'sku', upper(trim(sku)), count(*) FROM products WHERE sku IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'inventory', 'inventory_id', CAST(inventory_id AS VARCHAR), count(*) FROM inventory WHERE inventory_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'reorder_points', 'reorder_id', CAST(reorder_id AS VARCHAR), count(*) FROM reorder_points WHERE reorder_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'reorder_points', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM reorder_points WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'transactions', 'transaction_id', CAST(transaction_id AS VARCHAR), count(*) FROM transactions WHERE transaction_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
  UNION ALL SELECT 'alerts', 'alert_id', CAST(alert_id AS VARCHAR), count(*) FROM alerts WHERE alert_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
)
SELECT table_name, key_column, key_value, CAST(row_count AS BIGINT) AS row_count FROM dupes
