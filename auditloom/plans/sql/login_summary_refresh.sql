-- uses: login_audit_merge
SELECT
    (send_timestamp AT TIME ZONE 'UTC')::DATE AS day,
    host,
    count(*) FILTER (message_type = 'session start') AS n_starts,
    count(*) FILTER (message_type = 'session end') AS n_ends,
    count(*) FILTER (message_type = 'failed login') AS n_failures,
    count(DISTINCT local_user) FILTER (message_type = 'session start') AS n_users
FROM login_audit_merge
WHERE send_timestamp IS NOT NULL
GROUP BY ALL
