-- uses: stored_logins
SELECT
    event_id, host, local_user, remote_ip, send_timestamp AS started_at,
    lead(if(message_type = 'session end', event_id, NULL)) OVER session AS end_event_id,
    lead(if(message_type = 'session end', send_timestamp, NULL)) OVER session AS ended_at,
    epoch_us(ended_at) - sent_us AS duration_us
FROM stored_logins
WHERE message_type IN ('session start', 'session end')
    AND host || local_user || syslogtag IS NOT NULL
    AND send_timestamp IS NOT NULL
WINDOW session AS (PARTITION BY host, local_user, syslogtag ORDER BY send_timestamp, event_id)
QUALIFY message_type = 'session start'
