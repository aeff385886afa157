-- uses: events_classified
SELECT event_id, host, kind, usr, ip, workstation, command, event
FROM events_classified
WHERE kind IS NOT NULL OR event IS NOT NULL
