-- uses: winning_rules
SELECT event_id, host, winner AS event FROM events_decoded JOIN winning_rules USING (event_id)
