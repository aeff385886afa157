-- uses: events_parsed
SELECT host, usr AS local_user, syslogtag, event_id, send_timestamp AS started_at, ip AS remote_ip
FROM events_parsed
WHERE kind IN ('ssh_login', 'ssh_logout')
    AND host || syslogtag IS NOT NULL
    AND send_timestamp IS NOT NULL
QUALIFY kind = 'ssh_login' AND 1 = row_number() OVER (
    PARTITION BY host, usr, syslogtag ORDER BY send_timestamp DESC, event_id DESC
)
