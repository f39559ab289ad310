-- The ten newest alerts.
SELECT * FROM alerts ORDER BY created_at DESC NULLS LAST, alert_id DESC LIMIT 10
