-- uses: events_parsed
SELECT DISTINCT
    event_id,
    CASE
        WHEN kind LIKE '%login' THEN 'session start'
        WHEN kind IN ('ssh_logout', 'ts_logoff') THEN 'session end'
        ELSE 'failed login'
    END AS message_type,
    if(route = 'windows', lower(host), host) AS host,
    send_timestamp,
    syslogtag,
    if(route = 'windows', lower(usr), usr) AS local_user,
    ip AS remote_ip,
    if(kind = 'ssh_invalid_user', 'N', 'Y') AS existing_user
FROM events_parsed
WHERE kind <> 'ssh_command'
