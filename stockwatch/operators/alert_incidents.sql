-- Alerts grouped into incidents: an alert belongs to the incident that is still open when it is raised.
WITH a AS (
  SELECT product_id, upper(trim(alert_type)) AS alert_type, alert_id, created_at,
         CASE WHEN is_resolved = false THEN TIMESTAMP '9999-01-01' WHEN is_resolved AND resolved_at > created_at THEN resolved_at ELSE created_at END AS until,
         CASE upper(trim(severity)) WHEN 'INFO' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'CRITICAL' THEN 3 END AS rank
  FROM alerts WHERE created_at IS NOT NULL
),
b AS (
  SELECT *, coalesce(created_at > max(until) OVER (PARTITION BY product_id, alert_type ORDER BY created_at, alert_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins FROM a
),
c AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY product_id, alert_type ORDER BY created_at, alert_id ROWS UNBOUNDED PRECEDING) AS incident FROM b)
SELECT product_id, alert_type, min(created_at) AS opened_at, nullif(max(until), TIMESTAMP '9999-01-01') AS closed_at,
       count(*) AS alert_count, CASE max(rank) WHEN 1 THEN 'INFO' WHEN 2 THEN 'WARNING' WHEN 3 THEN 'CRITICAL' END AS severity
FROM c GROUP BY product_id, alert_type, incident
