-- Each web alert's description and solution with white space collapsed, trimmed and cut.
SELECT report_id, pos1, pos2, description, solution FROM ({{web_alert_fields}})
