-- uses: login_audit_load, stored_starts
SELECT DISTINCT ON (local_user, host)
    local_user, host, event_id, send_timestamp AS first_seen, remote_ip,
    count(*) OVER (PARTITION BY local_user, host) AS n_logins,
    NOT EXISTS (FROM stored_starts s WHERE s.local_user = fresh.local_user) AS new_account
FROM login_audit_load fresh ANTI JOIN stored_starts USING (local_user, host)
WHERE message_type = 'session start'
    AND local_user || host IS NOT NULL
    AND send_timestamp IS NOT NULL
ORDER BY send_timestamp, event_id
