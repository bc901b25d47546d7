-- Each web alert's severity from the first word of its risk description.
WITH alert AS (
    SELECT report_id, pos1, pos2, riskdesc,
           regexp_extract(coalesce(riskdesc, ''), '^\s*(\S+)', 1) AS word
    FROM ({{web_alert_fields}})
)
SELECT report_id, pos1, pos2, riskdesc,
       CASE WHEN word = 'Critical' THEN 'High'
            WHEN word IN ('High', 'Medium', 'Low', 'Informational') THEN word
            ELSE 'Informational' END AS severity
FROM alert
