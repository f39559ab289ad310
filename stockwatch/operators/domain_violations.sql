-- Every broken column rule of the five core tables, once per (table, row key, column, rule).
WITH domain AS (
SELECT DISTINCT * FROM (
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, 'sku' AS column_name, 'not_null' AS rule FROM products WHERE sku IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, 'product_name' AS column_name, 'not_null' AS rule FROM products WHERE product_name IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, 'category' AS column_name, 'not_null' AS rule FROM products WHERE category IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, 'unit_price' AS column_name, 'not_null' AS rule FROM products WHERE unit_price IS NULL
UNION ALL
SELECT 'products', CAST(product_id AS BIGINT), 'category', 'enum' FROM products WHERE category IS NOT NULL AND upper(trim(category)) NOT IN ('AC_UNIT', 'AIR_PURIFIER', 'FILTER', 'THERMOSTAT')
UNION ALL
SELECT 'products', CAST(product_id AS BIGINT), 'seasonality', 'enum' FROM products WHERE seasonality IS NOT NULL AND upper(trim(seasonality)) NOT IN ('SUMMER', 'WINTER', 'YEAR_ROUND')
UNION ALL
SELECT 'products', CAST(product_id AS BIGINT), 'sku', 'length' FROM products WHERE length(sku) > 50
UNION ALL
SELECT 'products', CAST(product_id AS BIGINT), 'product_name', 'length' FROM products WHERE length(product_name) > 200
UNION ALL
SELECT 'products', CAST(product_id AS BIGINT), 'sub_category', 'length' FROM products WHERE length(sub_category) > 100
UNION ALL
SELECT 'inventory' AS table_name, CAST(inventory_id AS BIGINT) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM inventory WHERE product_id IS NULL
UNION ALL
SELECT 'inventory' AS table_name, CAST(inventory_id AS BIGINT) AS row_key, 'batch_number' AS column_name, 'not_null' AS rule FROM inventory WHERE batch_number IS NULL
UNION ALL
SELECT 'inventory' AS table_name, CAST(inventory_id AS BIGINT) AS row_key, 'manufacturing_date' AS column_name, 'not_null' AS rule FROM inventory WHERE manufacturing_date IS NULL
UNION ALL
SELECT 'inventory' AS table_name, CAST(inventory_id AS BIGINT) AS row_key, 'quantity' AS column_name, 'not_null' AS rule FROM inventory WHERE quantity IS NULL
UNION ALL
SELECT 'inventory' AS table_name, CAST(inventory_id AS BIGINT) AS row_key, 'warehouse_location' AS column_name, 'not_null' AS rule FROM inventory WHERE warehouse_location IS NULL
UNION ALL
SELECT 'inventory' AS table_name, CAST(inventory_id AS BIGINT) AS row_key, 'received_date' AS column_name, 'not_null' AS rule FROM inventory WHERE received_date IS NULL
UNION ALL
SELECT 'inventory', CAST(inventory_id AS BIGINT), 'status', 'enum' FROM inventory WHERE status IS NOT NULL AND upper(trim(status)) NOT IN ('AVAILABLE', 'RESERVED', 'EXPIRED', 'DAMAGED', 'SOLD')
UNION ALL
SELECT 'inventory', CAST(inventory_id AS BIGINT), 'batch_number', 'length' FROM inventory WHERE length(batch_number) > 50
UNION ALL
SELECT 'inventory', CAST(inventory_id AS BIGINT), 'warehouse_location', 'length' FROM inventory WHERE length(warehouse_location) > 50
UNION ALL
SELECT 'reorder_points' AS table_name, CAST(reorder_id AS BIGINT) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM reorder_points WHERE product_id IS NULL
UNION ALL
SELECT 'reorder_points' AS table_name, CAST(reorder_id AS BIGINT) AS row_key, 'min_stock' AS column_name, 'not_null' AS rule FROM reorder_points WHERE min_stock IS NULL
UNION ALL
SELECT 'reorder_points' AS table_name, CAST(reorder_id AS BIGINT) AS row_key, 'max_stock' AS column_name, 'not_null' AS rule FROM reorder_points WHERE max_stock IS NULL
UNION ALL
SELECT 'reorder_points' AS table_name, CAST(reorder_id AS BIGINT) AS row_key, 'reorder_point' AS column_name, 'not_null' AS rule FROM reorder_points WHERE reorder_point IS NULL
UNION ALL
SELECT 'transactions' AS table_name, CAST(transaction_id AS BIGINT) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM transactions WHERE product_id IS NULL
UNION ALL
SELECT 'transactions' AS table_name, CAST(transaction_id AS BIGINT) AS row_key, 'inventory_id' AS column_name, 'not_null' AS rule FROM transactions WHERE inventory_id IS NULL
UNION ALL
SELECT 'transactions' AS table_name, CAST(transaction_id AS BIGINT) AS row_key, 'transaction_type' AS column_name, 'not_null' AS rule FROM transactions WHERE transaction_type IS NULL
UNION ALL
SELECT 'transactions' AS table_name, CAST(transaction_id AS BIGINT) AS row_key, 'quantity' AS column_name, 'not_null' AS rule FROM transactions WHERE quantity IS NULL
UNION ALL
SELECT 'transactions' AS table_name, CAST(transaction_id AS BIGINT) AS row_key, 'performed_by' AS column_name, 'not_null' AS rule FROM transactions WHERE performed_by IS NULL
UNION ALL
SELECT 'transactions', CAST(transaction_id AS BIGINT), 'transaction_type', 'enum' FROM transactions WHERE transaction_type IS NOT NULL AND upper(trim(transaction_type)) NOT IN ('RECEIVED', 'SOLD', 'RESERVED', 'RETURNED', 'ADJUSTED', 'EXPIRED', 'DAMAGED')
UNION ALL
SELECT 'transactions', CAST(transaction_id AS BIGINT), 'reference_number', 'length' FROM transactions WHERE length(reference_number) > 100
UNION ALL
SELECT 'transactions', CAST(transaction_id AS BIGINT), 'performed_by', 'length' FROM transactions WHERE length(performed_by) > 100
UNION ALL
SELECT 'alerts' AS table_name, CAST(alert_id AS BIGINT) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM alerts WHERE product_id IS NULL
UNION ALL
SELECT 'alerts' AS table_name, CAST(alert_id AS BIGINT) AS row_key, 'alert_type' AS column_name, 'not_null' AS rule FROM alerts WHERE alert_type IS NULL
UNION ALL
SELECT 'alerts' AS table_name, CAST(alert_id AS BIGINT) AS row_key, 'severity' AS column_name, 'not_null' AS rule FROM alerts WHERE severity IS NULL
UNION ALL
SELECT 'alerts' AS table_name, CAST(alert_id AS BIGINT) AS row_key, 'message' AS column_name, 'not_null' AS rule FROM alerts WHERE message IS NULL
UNION ALL
SELECT 'alerts', CAST(alert_id AS BIGINT), 'alert_type', 'enum' FROM alerts WHERE alert_type IS NOT NULL AND upper(trim(alert_type)) NOT IN ('LOW_STOCK', 'EXPIRY', 'DISCREPANCY', 'OVERSTOCK', 'FIFO_WARNING')
UNION ALL
SELECT 'alerts', CAST(alert_id AS BIGINT), 'severity', 'enum' FROM alerts WHERE severity IS NOT NULL AND upper(trim(severity)) NOT IN ('INFO', 'WARNING', 'CRITICAL')
UNION ALL
SELECT 'alerts', CAST(alert_id AS BIGINT), 'resolved_by', 'length' FROM alerts WHERE length(resolved_by) > 100
))
SELECT * FROM domain
