-- uses: events_parsed
SELECT event_id, kind, usr, ip, workstation, command FROM events_parsed
