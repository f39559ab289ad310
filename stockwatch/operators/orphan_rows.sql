-- Rows whose foreign key names no parent.
WITH orphans AS (
  SELECT DISTINCT * FROM (
    SELECT 'inventory' AS table_name, inventory_id AS row_key, 'product_id' AS column_name, product_id AS missing_id FROM inventory WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'reorder_points', reorder_id, 'product_id', product_id FROM reorder_points WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'alerts', alert_id, 'product_id', product_id FROM alerts WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'transactions', transaction_id, 'product_id', product_id FROM transactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    UNION ALL SELECT 'transactions', transaction_id, 'inventory_id', inventory_id FROM transactions WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)
  )
)
SELECT table_name, CAST(row_key AS BIGINT) AS row_key, column_name, CAST(missing_id AS BIGINT) AS missing_id FROM orphans
