-- The February review: summer policies scaled by 0.80, rounded half away from zero.
SELECT r.reorder_id, r.product_id, r.min_stock, r.max_stock,
       CASE WHEN r.product_id IN (SELECT product_id FROM products WHERE upper(trim(seasonality)) = 'SUMMER') THEN CAST(round(r.reorder_point * 0.80::DECIMAL(3,2)) AS INTEGER) ELSE r.reorder_point END AS reorder_point,
       CASE WHEN r.product_id IN (SELECT product_id FROM products WHERE upper(trim(seasonality)) = 'SUMMER') THEN 0.80::DECIMAL(3,2) ELSE r.seasonal_multiplier END AS seasonal_multiplier,
       r.lead_time_days,
       CASE WHEN r.product_id IN (SELECT product_id FROM products WHERE upper(trim(seasonality)) = 'SUMMER') THEN DATE '2025-02-01' ELSE r.last_review_date END AS last_review_date
FROM reorder_points r
