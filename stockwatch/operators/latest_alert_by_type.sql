-- The newest alert of each normalised type.
SELECT alert_type, alert_id, product_id, severity, message, created_at FROM (
  SELECT upper(trim(alert_type)) AS alert_type, alert_id, product_id, severity, message, created_at,
         row_number() OVER (PARTITION BY upper(trim(alert_type)) ORDER BY created_at DESC NULLS LAST, alert_id DESC) AS _rn
  FROM alerts WHERE alert_type IS NOT NULL
) WHERE _rn = 1
