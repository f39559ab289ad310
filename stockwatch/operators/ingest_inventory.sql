-- Valid batches of accepted products, status normalised, available units added.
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
inv_bad AS (SELECT row_key FROM (SELECT 'inventory' AS table_name, CAST(inventory_id AS BIGINT) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM inventory WHERE product_id IS NULL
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
SELECT 'inventory', CAST(inventory_id AS BIGINT), 'warehouse_location', 'length' FROM inventory WHERE length(warehouse_location) > 50)),
inv_acc AS (
  SELECT * FROM inventory WHERE inventory_id NOT IN (SELECT row_key FROM inv_bad WHERE row_key IS NOT NULL)
    AND product_id IN (SELECT product_id FROM prod_acc)
)
SELECT inventory_id, product_id, batch_number, manufacturing_date, expiry_date, quantity, reserved_quantity,
       quantity - reserved_quantity AS available_quantity, warehouse_location, received_date, last_physical_count,
       upper(trim(status)) AS status, created_at, updated_at
FROM inv_acc
