-- Per finished run: report files that landed after it finished, and how late the last one was.
WITH files AS (
    SELECT run_id, received_at, 1 AS web FROM web_scan_files
    UNION ALL
    SELECT run_id, received_at, 0 AS web FROM host_scan_files
), late AS (
    SELECT f.run_id, r.finished_at, f.received_at, f.web
    FROM files f JOIN scan_runs r ON f.run_id = r.run_id
    WHERE r.finished_at IS NOT NULL AND f.received_at > r.finished_at
)
SELECT run_id, min(finished_at) AS finished_at, CAST(count(*) AS BIGINT) AS late_files,
       CAST(sum(web) AS BIGINT) AS late_web_files, max(received_at) AS last_received_at,
       CAST(floor((epoch_us(max(received_at)) - epoch_us(min(finished_at))) / 3600000000) AS BIGINT)
           AS hours_late
FROM late
GROUP BY run_id
