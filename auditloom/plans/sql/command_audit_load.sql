-- uses: events_parsed
SELECT DISTINCT event_id, command, host, send_timestamp, usr AS local_user, syslogtag
FROM events_parsed
WHERE kind = 'ssh_command'
