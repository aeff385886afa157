-- uses: events_classified, event_labels
SELECT
    rule_name,
    count(event_id) AS n_matched,
    count(*) FILTER (winner = rule_name) AS n_first,
    count(*) FILTER (event = rule_name) AS n_alerts,
    count(label) AS n_judged,
    count(*) FILTER (label) AS n_malicious,
    max(received_at) AS last_received_at
FROM rule_catalog
LEFT JOIN match_rules_contains USING (rule_name)
LEFT JOIN (SELECT DISTINCT ON (event_id) * FROM events_classified) USING (event_id)
LEFT JOIN event_labels USING (event_id)
GROUP BY rule_name
