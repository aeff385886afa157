-- uses: events_decoded, rule_terms
SELECT event_id, rule_name
FROM events_decoded JOIN rule_terms ON term <> '' AND contains(body, term)
GROUP BY event_id, rule_name, n_groups
HAVING count(DISTINCT place) = n_groups
UNION
SELECT event_id, rule_name FROM raw_logs JOIN rule_catalog ON len(term_groups) = 0
