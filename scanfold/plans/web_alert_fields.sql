-- One row per alert of a parsed web report: raw risk description, weakness id, name, site name,
-- number of listed instances, and cleaned description (500) and solution (300) text.
-- White space is Unicode white space plus the separators U+001C..U+001F.
WITH docs AS (
    SELECT report_id, body::JSON AS doc
    FROM web_scan_files
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), sites AS (
    SELECT report_id, doc,
           unnest(range(CAST(coalesce(json_array_length(doc, '$.site'), 0) AS BIGINT))) AS pos1
    FROM docs
), site_docs AS (
    SELECT report_id, pos1, json_extract(doc, '$.site[' || pos1 || ']') AS site FROM sites
), alerts AS (
    SELECT report_id, pos1, site,
           unnest(range(CAST(coalesce(json_array_length(site, '$.alerts'), 0) AS BIGINT))) AS pos2
    FROM site_docs
), alert_docs AS (
    SELECT report_id, pos1, pos2, json_extract_string(site, '$."@name"') AS site_name,
           json_extract(site, '$.alerts[' || pos2 || ']') AS alert
    FROM alerts
)
SELECT report_id, CAST(pos1 AS INTEGER) AS pos1, CAST(pos2 AS INTEGER) AS pos2,
       json_extract_string(alert, '$.riskdesc') AS riskdesc,
       json_extract_string(alert, '$.cweid') AS cweid,
       json_extract_string(alert, '$.name') AS name,
       site_name,
       CAST(coalesce(json_array_length(alert, '$.instances'), 0) AS INTEGER) AS n_instances,
       nullif(substring(trim(regexp_replace(json_extract_string(alert, '$.desc'), '[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '),
                        1, 500), '') AS description,
       nullif(substring(trim(regexp_replace(json_extract_string(alert, '$.solution'), '[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '),
                        1, 300), '') AS solution
FROM alert_docs
