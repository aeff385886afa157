-- uses: events_classified
-- Each tagged event once.
SELECT DISTINCT event_id, event AS rule_name, lower(host) AS host, received_at
FROM events_classified
WHERE event IS NOT NULL
