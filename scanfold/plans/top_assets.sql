-- The five assets with the most deduplicated web findings; ties by first appearance.
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_ord) AS INTEGER) AS rank,
       asset, CAST(n AS BIGINT) AS rows
FROM (SELECT asset, count(*) AS n, min(ord) AS first_ord
      FROM ({{dedup_web_rows}}) GROUP BY asset)
ORDER BY n DESC, first_ord
LIMIT 5
