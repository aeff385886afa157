-- uses: events_parsed
SELECT event_id, kind, usr, ip FROM events_parsed WHERE route = 'ssh' AND kind IS NOT NULL
