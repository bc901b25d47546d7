-- The latest valid verdict per finding key (greatest checked_at, then verdict_id).
WITH normalized AS (
    SELECT DISTINCT run_id, scanner, asset, url_or_port, finding_name, verdict_id, checked_at,
           upper(trim(agent_status)) AS agent_status, agent_command, agent_evidence
    FROM agent_verdicts
), ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, scanner, asset, url_or_port, finding_name
        ORDER BY checked_at DESC, verdict_id DESC) AS rn
    FROM normalized
    WHERE agent_status IN ('CONFIRMED_PRESENT', 'REPRODUCED', 'CHECKED_NO_EXPLOIT',
                           'NOT_REPRODUCED', 'ERROR')
)
SELECT run_id, scanner, asset, url_or_port, finding_name, verdict_id, checked_at,
       agent_status, agent_command, agent_evidence
FROM ordered
WHERE rn = 1
