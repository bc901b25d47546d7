-- Each web alert's weakness id as a CWE label.
SELECT report_id, pos1, pos2, cweid,
       CASE WHEN cweid IS NOT NULL AND cweid <> '' THEN 'CWE-' || cweid END AS cwe
FROM ({{web_alert_fields}})
