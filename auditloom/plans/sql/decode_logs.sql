-- uses: events_decoded
SELECT event_id, host, headers['timestamp'] AS "timestamp", syslogtag, programname, body
FROM events_decoded
