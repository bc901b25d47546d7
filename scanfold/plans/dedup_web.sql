-- The first web finding in input order (file path, positions) per run, name, severity and asset.
SELECT report_id, pos1, pos2, pos3, run_id, finding_name, severity, asset, url_or_port
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, finding_name, severity, asset
                                 ORDER BY file_path, pos1, pos2, pos3) AS rn
    FROM ({{web_finding_rows}})
)
WHERE rn = 1
