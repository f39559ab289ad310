-- The valid products and policies of a catalogue as new rows, numbered from 1 in the order of their old ids.
WITH accepted_products AS (
{ingest_products}
),
accepted_policies AS (
{ingest_reorder_points}
),
p AS (SELECT *, row_number() OVER (ORDER BY product_id) AS new_id FROM accepted_products),
r AS (SELECT *, row_number() OVER (ORDER BY reorder_id) AS new_id FROM accepted_policies)
SELECT p.product_id AS source_product_id, p.new_id AS product_id, sku, product_name, category, NULL AS sub_category, unit_price,
       NULL AS weight_kg, shelf_life_months, seasonality, TIMESTAMP '2025-02-01' AS created_at, TIMESTAMP '2025-02-01' AS updated_at,
       r.new_id AS reorder_id, min_stock, max_stock, reorder_point, seasonal_multiplier,
       CASE WHEN r.new_id IS NOT NULL THEN 7 END AS lead_time_days, NULL AS last_review_date
FROM p LEFT JOIN r ON r.product_id = p.product_id
