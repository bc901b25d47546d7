-- The ordered rule list with its defaults: one row per rule, rule_id order is precedence.
SELECT CAST(rule_id AS INTEGER) AS rule_id,
       lower(match_type) AS match_type,
       pattern,
       coalesce(trim(tactic), 'Unknown') AS tactic,
       nullif(trim(technique_id), '') AS technique_id,
       nullif(trim(technique_name), '') AS technique_name,
       coalesce(trim(reason), 'Rule-based mapping') AS reason,
       coalesce(try_cast(trim(confidence) AS DOUBLE), 0.5) AS confidence,
       lower(match_type) IN ('finding_name', 'cwe', 'cve') AS known
FROM mapping_rules
