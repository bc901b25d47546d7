-- Finding keys whose valid verdicts at their latest check time disagree, with the verdict the
-- latest-verdict rule keeps there (greatest verdict_id).
WITH valid AS (
    SELECT DISTINCT run_id, scanner, asset, url_or_port, finding_name, checked_at, verdict_id,
           upper(trim(agent_status)) AS status
    FROM agent_verdicts
    WHERE upper(trim(agent_status)) IN ('CONFIRMED_PRESENT', 'REPRODUCED', 'CHECKED_NO_EXPLOIT',
                                        'NOT_REPRODUCED', 'ERROR')
), per_time AS (
SELECT run_id, scanner, asset, url_or_port, finding_name, checked_at,
       CAST(count(DISTINCT verdict_id) AS BIGINT) AS verdicts,
       CAST(count(DISTINCT status) AS BIGINT) AS statuses,
       max(verdict_id) AS kept_verdict_id,
       arg_max(status, verdict_id) AS kept_status
FROM valid
GROUP BY run_id, scanner, asset, url_or_port, finding_name, checked_at
)
SELECT * FROM per_time
QUALIFY statuses > 1 AND checked_at = max(checked_at) OVER (PARTITION BY run_id, scanner, asset, url_or_port, finding_name)
