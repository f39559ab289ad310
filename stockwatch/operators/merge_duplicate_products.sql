-- Products that repeat another one's SKU, the product that is kept, and how many rows moved to it.
WITH valid AS (
{ingest_products}
),
skus AS (SELECT product_id, upper(trim(sku)) AS sku FROM products WHERE trim(sku) <> ''),
kept AS (
  SELECT sku, coalesce(min(product_id) FILTER (product_id IN (SELECT product_id FROM valid)), min(product_id)) AS kept_product_id
  FROM skus GROUP BY sku
)
SELECT product_id, kept_product_id,
       (SELECT count(*) FROM inventory x WHERE x.product_id = s.product_id) AS batches,
       (SELECT count(*) FROM reorder_points x WHERE x.product_id = s.product_id) AS policies,
       (SELECT count(DISTINCT transaction_id) FROM transactions x WHERE x.product_id = s.product_id) AS movements,
       (SELECT count(*) FROM alerts x WHERE x.product_id = s.product_id) AS alerts,
       (SELECT count(DISTINCT seq) FROM stock_updates x WHERE x.product_id = s.product_id)
       + (SELECT count(*) FROM stock_receipts x WHERE x.product_id = s.product_id)
       + (SELECT count(*) FROM stock_counts x WHERE x.product_id = s.product_id) AS feed_rows
FROM skus s JOIN kept USING (sku) WHERE product_id <> kept_product_id
