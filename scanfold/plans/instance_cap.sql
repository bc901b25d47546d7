-- Per web alert with instances: how many the report lists and how many flattening keeps (10).
SELECT report_id, pos1, pos2, n_instances AS instances, least(n_instances, 10) AS kept
FROM ({{web_alert_fields}})
WHERE n_instances > 0
