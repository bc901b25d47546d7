-- Web alerts without instances: one finding at the site itself, names kept as written.
SELECT report_id, pos1, pos2, coalesce(site_name, 'unknown') AS asset,
       coalesce(site_name, 'unknown') AS url_or_port, coalesce(name, 'Unknown Alert') AS finding_name
FROM ({{web_alert_fields}})
WHERE n_instances = 0
