-- uses: events_routed
SELECT event_id, send_timestamp FROM events_routed
