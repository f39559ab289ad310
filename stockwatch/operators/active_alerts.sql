-- Unresolved alerts of known products with their age in days on 2025-02-01.
SELECT a.alert_id, a.product_id, p.product_name, p.sku, upper(trim(a.alert_type)) AS alert_type,
       upper(trim(a.severity)) AS severity, a.message, a.recommended_action, a.created_at,
       CAST(DATE '2025-02-01' - CAST(a.created_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_old
FROM alerts a JOIN products p ON p.product_id = a.product_id
WHERE a.is_resolved = false
