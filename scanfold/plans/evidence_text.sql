-- The evidence string of each kept web instance.
SELECT report_id, pos1, pos2, pos3, coalesce(evidence, '') AS evidence
FROM ({{web_finding_rows}})
WHERE pos3 >= 0
