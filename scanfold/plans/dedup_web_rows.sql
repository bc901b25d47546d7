-- Deduplicated web findings with their position in input order (ord, 1-based).
SELECT *, row_number() OVER (ORDER BY file_path, pos1, pos2, pos3) AS ord
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, finding_name, severity, asset
                                 ORDER BY file_path, pos1, pos2, pos3) AS rn
    FROM ({{web_finding_rows}})
)
WHERE rn = 1
