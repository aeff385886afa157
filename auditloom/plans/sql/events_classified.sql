-- uses: events_parsed, winning_rules
-- Parsed rows, with the winning rule as the tag of those that have no kind.
SELECT *, if(kind IS NULL, winner, NULL) AS event
FROM events_parsed LEFT JOIN winning_rules USING (event_id)
