-- uses: events_routed
SELECT event_id, valid, missing_headers FROM events_routed
