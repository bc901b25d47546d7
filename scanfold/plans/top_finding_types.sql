-- The ten most frequent names among deduplicated web findings; ties by first appearance.
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_ord) AS INTEGER) AS rank,
       finding_name, substring(finding_name, 1, 50) AS name_short, CAST(n AS BIGINT) AS rows
FROM (SELECT finding_name, count(*) AS n, min(ord) AS first_ord
      FROM ({{dedup_web_rows}}) GROUP BY finding_name)
ORDER BY n DESC, first_ord
LIMIT 10
