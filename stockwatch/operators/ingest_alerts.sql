-- Valid alerts of accepted products; type and severity normalised.
WITH prod_bad AS (SELECT row_key FROM (SELECT 'products' AS table_name, CAST(product_id AS BIGINT) AS row_key, 'sku' AS column_name, 'not_null' AS rule FROM products WHERE sku IS NULL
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
SELECT 'products', CAST(product_id AS BIGINT), 'sub_category', 'length' FROM products WHERE length(sub_category) > 100)),
prod_ok AS (SELECT * FROM products WHERE product_id NOT IN (SELECT row_key FROM prod_bad WHERE row_key IS NOT NULL)),
prod_acc AS (
  SELECT p.* FROM prod_ok p
  WHERE p.product_id = (SELECT min(q.product_id) FROM prod_ok q WHERE upper(trim(q.sku)) = upper(trim(p.sku)))
),
al_bad AS (SELECT row_key FROM (SELECT 'alerts' AS table_name, CAST(alert_id AS BIGINT) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM alerts WHERE product_id IS NULL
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
SELECT 'alerts', CAST(alert_id AS BIGINT), 'resolved_by', 'length' FROM alerts WHERE length(resolved_by) > 100))
SELECT alert_id, product_id, upper(trim(alert_type)) AS alert_type, upper(trim(severity)) AS severity, message,
       recommended_action, is_resolved, resolved_at, resolved_by, created_at
FROM alerts
WHERE alert_id NOT IN (SELECT row_key FROM al_bad WHERE row_key IS NOT NULL)
  AND product_id IN (SELECT product_id FROM prod_acc)
