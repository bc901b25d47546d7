-- Per web report that parses as a JSON object: how many sites, alerts and instances it lists.
WITH docs AS (
    SELECT report_id, run_id, file_path, body::JSON AS doc
    FROM web_scan_files
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), sites AS (
    SELECT report_id, unnest(range(CAST(coalesce(json_array_length(doc, '$.site'), 0) AS BIGINT))) AS i, doc
    FROM docs
), site_alerts AS (
    SELECT report_id, json_extract(doc, '$.site[' || i || ']') AS site FROM sites
), alerts AS (
    SELECT report_id, site,
           unnest(range(CAST(coalesce(json_array_length(site, '$.alerts'), 0) AS BIGINT))) AS j
    FROM site_alerts
), per_report AS (
    SELECT report_id, count(*) AS alert_count,
           sum(coalesce(json_array_length(json_extract(site, '$.alerts[' || j || ']'),
                                          '$.instances'), 0)) AS instance_count
    FROM alerts
    GROUP BY report_id
)
SELECT d.report_id, d.run_id, d.file_path,
       CAST(coalesce(json_array_length(d.doc, '$.site'), 0) AS INTEGER) AS site_count,
       CAST(coalesce(p.alert_count, 0) AS INTEGER) AS alert_count,
       CAST(coalesce(p.instance_count, 0) AS INTEGER) AS instance_count
FROM docs d LEFT JOIN per_report p USING (report_id)
