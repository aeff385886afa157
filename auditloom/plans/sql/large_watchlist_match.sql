-- uses: events_decoded
SELECT DISTINCT event_id, term
FROM events_decoded JOIN threat_indicators ON term <> '' AND contains(body, term)
