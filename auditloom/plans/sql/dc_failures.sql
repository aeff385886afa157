-- uses: events_parsed
SELECT event_id, kind, usr, ip, workstation FROM events_parsed WHERE kind LIKE 'dc%failure'
