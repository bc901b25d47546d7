-- One finding row per site, alert and kept instance (the first 10) of every parsed web report,
-- with the file path that fixes input order. An alert without instances gives one row (pos3 -1).
-- White space is Unicode white space plus the separators U+001C..U+001F.
WITH docs AS (
    SELECT report_id, run_id, file_path, body::JSON AS doc
    FROM web_scan_files
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), sites AS (
    SELECT report_id, run_id, file_path, doc,
           unnest(range(CAST(coalesce(json_array_length(doc, '$.site'), 0) AS BIGINT))) AS pos1
    FROM docs
), site_docs AS (
    SELECT report_id, run_id, file_path, pos1, json_extract(doc, '$.site[' || pos1 || ']') AS site
    FROM sites
), alerts AS (
    SELECT report_id, run_id, file_path, pos1, site,
           unnest(range(CAST(coalesce(json_array_length(site, '$.alerts'), 0) AS BIGINT))) AS pos2
    FROM site_docs
), alert_docs AS (
    SELECT report_id, run_id, file_path, pos1, pos2,
           json_extract_string(site, '$."@name"') AS site_name,
           json_extract(site, '$.alerts[' || pos2 || ']') AS alert
    FROM alerts
), alert_rows AS (
    SELECT *, CAST(coalesce(json_array_length(alert, '$.instances'), 0) AS BIGINT) AS n_instances
    FROM alert_docs
), instance_rows AS (
    SELECT *, unnest(CASE WHEN n_instances = 0 THEN [-1]
                          ELSE range(least(n_instances, 10)) END) AS pos3
    FROM alert_rows
), fields AS (
    SELECT report_id, run_id, file_path, pos1, pos2, pos3,
           coalesce(site_name, 'unknown') AS asset,
           coalesce(json_extract_string(alert, '$.name'), 'Unknown Alert') AS finding_name,
           json_extract_string(alert, '$.riskdesc') AS riskdesc,
           json_extract_string(alert, '$.cweid') AS cweid,
           json_extract_string(alert, '$.pluginid') AS plugin_id,
           json_extract_string(alert, '$.desc') AS description,
           json_extract_string(alert, '$.solution') AS solution,
           CASE WHEN pos3 >= 0 THEN json_extract(alert, '$.instances[' || pos3 || ']') END AS inst
    FROM instance_rows
), cleaned AS (
    SELECT *,
           regexp_extract(coalesce(riskdesc, ''), '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([^\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)', 1) AS risk_word,
           nullif(substring(trim(regexp_replace(description, '[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), 1, 500), '') AS description_clean,
           nullif(substring(trim(regexp_replace(solution, '[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), 1, 300), '') AS solution_clean,
           json_extract_string(inst, '$.uri') AS uri,
           CASE WHEN inst IS NOT NULL THEN
               regexp_replace(
                   coalesce(json_extract_string(inst, '$.method'), 'GET') || ' '
                   || coalesce(json_extract_string(inst, '$.param'), '') || ' | '
                   || coalesce(nullif(substring(trim(regexp_replace(json_extract_string(inst, '$.evidence'),
                                                                    '[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), 1, 200), ''), ''),
                   '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
           END AS evidence_full
    FROM fields
)
SELECT report_id, file_path,
       CAST(pos1 AS INTEGER) AS pos1, CAST(pos2 AS INTEGER) AS pos2, CAST(pos3 AS INTEGER) AS pos3,
       run_id, 'ZAP' AS scanner,
       nullif(asset, '') AS asset,
       nullif(coalesce(uri, asset), '') AS url_or_port,
       nullif(finding_name, '') AS finding_name,
       CASE WHEN risk_word = 'Critical' THEN 'High'
            WHEN risk_word IN ('High', 'Medium', 'Low', 'Informational') THEN risk_word
            ELSE 'Informational' END AS severity,
       CASE WHEN cweid IS NOT NULL AND cweid <> '' THEN 'CWE-' || cweid END AS cwe,
       nullif(plugin_id, '') AS plugin_id,
       description_clean AS description,
       nullif(evidence_full, '') AS evidence,
       solution_clean AS solution
FROM cleaned
