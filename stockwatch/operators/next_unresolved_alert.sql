-- The lowest unresolved alert id.
SELECT min(alert_id) AS alert_id FROM alerts WHERE is_resolved = false HAVING min(alert_id) IS NOT NULL
