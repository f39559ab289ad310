-- Alert totals per known product id.
SELECT a.product_id, p.product_name, CAST(count(*) AS BIGINT) AS total_alerts,
       CAST(sum(CASE WHEN a.is_resolved = false THEN 1 ELSE 0 END) AS BIGINT) AS unresolved
FROM alerts a JOIN products p ON p.product_id = a.product_id
GROUP BY a.product_id, p.product_name
