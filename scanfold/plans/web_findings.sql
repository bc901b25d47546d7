-- One finding row per site, alert and kept instance of every parsed web report.
SELECT report_id, pos1, pos2, pos3, run_id, scanner, asset, url_or_port, finding_name, severity,
       cwe, plugin_id, description, evidence, solution
FROM ({{web_finding_rows}})
