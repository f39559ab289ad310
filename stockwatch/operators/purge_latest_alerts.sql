-- Alerts left after removing ids above the maximum minus 20.
SELECT * FROM alerts WHERE alert_id <= (SELECT max(alert_id) FROM alerts) - 20
