-- uses: events_routed
SELECT event_id, route FROM events_routed
