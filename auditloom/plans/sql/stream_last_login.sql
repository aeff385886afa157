-- uses: login_audit_load
SELECT DISTINCT ON (local_user) local_user, event_id, send_timestamp AS last_login, host, remote_ip
FROM (
    SELECT *, false AS streamed FROM login_history
    UNION ALL
    SELECT *, true FROM login_audit_load
)
WHERE message_type = 'session start' AND local_user IS NOT NULL AND send_timestamp IS NOT NULL
ORDER BY send_timestamp DESC, event_id DESC, streamed DESC
