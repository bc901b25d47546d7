-- The web ingest summary: stage counts, severity mix, distinct assets, top names and top assets.
SELECT 'stage' AS section, 'extracted' AS label, CAST(NULL AS INTEGER) AS rank,
       CAST(count(*) AS BIGINT) AS rows, CAST(NULL AS DOUBLE) AS pct
FROM ({{web_finding_rows}})
UNION ALL
SELECT 'stage', 'deduplicated', NULL, CAST(count(*) AS BIGINT), NULL FROM ({{dedup_web_rows}})
UNION ALL
SELECT 'severity', severity, NULL, rows, pct FROM ({{web_severity_distribution}})
UNION ALL
SELECT 'assets', 'assets', NULL, assets, NULL FROM ({{web_asset_count}})
UNION ALL
SELECT 'top_names', finding_name, rank, rows, NULL FROM ({{top_finding_types}})
UNION ALL
SELECT 'top_assets', asset, rank, rows, NULL FROM ({{top_assets}})
