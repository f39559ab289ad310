-- Counts per normalised alert type and severity.
SELECT upper(trim(alert_type)) AS alert_type, upper(trim(severity)) AS severity,
       CAST(count(*) AS BIGINT) AS count, CAST(sum(CASE WHEN is_resolved = false THEN 1 ELSE 0 END) AS BIGINT) AS unresolved
FROM alerts GROUP BY 1, 2
