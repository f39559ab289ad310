-- Valid products, each SKU kept once at its lowest product id; enums normalised.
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
)
SELECT product_id, sku, product_name, upper(trim(category)) AS category, sub_category, unit_price, weight_kg,
       shelf_life_months, upper(trim(seasonality)) AS seasonality, created_at, updated_at
FROM prod_acc
