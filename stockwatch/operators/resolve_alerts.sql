-- The latest request per alert resolves it; unknown ids do nothing.
WITH win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY seq DESC) AS _rn
    FROM alert_resolutions WHERE alert_id IS NOT NULL
  ) WHERE _rn = 1
)
SELECT a.alert_id, a.product_id, a.alert_type, a.severity, a.message, a.recommended_action,
       CASE WHEN w.alert_id IS NOT NULL THEN true ELSE a.is_resolved END AS is_resolved,
       CASE WHEN w.alert_id IS NOT NULL THEN w.resolved_at ELSE a.resolved_at END AS resolved_at,
       CASE WHEN w.alert_id IS NOT NULL THEN w.resolved_by ELSE a.resolved_by END AS resolved_by,
       a.created_at
FROM alerts a LEFT JOIN win w ON w.alert_id = a.alert_id
