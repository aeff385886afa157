-- uses: match_rules_contains
-- The rule that takes precedence for each matched event.
SELECT event_id, first(rule_name ORDER BY priority, rule_name) AS winner
FROM match_rules_contains JOIN rule_catalog USING (rule_name)
GROUP BY event_id
