-- Deduplicated web findings per severity level, zeros included, with percent of all.
WITH d AS ({{dedup_web_rows}}),
levels(severity, o) AS (VALUES ('High', 1), ('Medium', 2), ('Low', 3), ('Informational', 4)),
counts AS (SELECT severity, count(*) AS n FROM d GROUP BY severity),
total AS (SELECT count(*) AS t FROM d)
SELECT l.severity, CAST(coalesce(c.n, 0) AS BIGINT) AS rows,
       CASE WHEN total.t = 0 THEN 0.0 ELSE 100.0 * coalesce(c.n, 0) / total.t END AS pct
FROM levels l LEFT JOIN counts c USING (severity) CROSS JOIN total
