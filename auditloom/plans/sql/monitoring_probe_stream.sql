-- uses: match_rules_contains
SELECT event_id, if(event_id IN (
    SELECT event_id FROM match_rules_contains WHERE contains(rule_name, 'MONITORING-patterns')
), 'Found alert', 'None found') AS status, received_at
FROM raw_logs
