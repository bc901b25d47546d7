-- Distinct assets among deduplicated web findings.
SELECT CAST(count(DISTINCT coalesce(asset, '')) AS BIGINT) AS assets FROM ({{dedup_web_rows}})
