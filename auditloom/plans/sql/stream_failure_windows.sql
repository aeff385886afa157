-- uses: login_audit_load
SELECT
    remote_ip, to_timestamp(300 * step) AS window_start, count(*) AS n_failures,
    count(DISTINCT local_user) AS n_users, count(DISTINCT host) AS n_hosts
FROM (
    SELECT *, epoch_us(send_timestamp) // 300_000_000 - unnest([0, 1]) AS step
    FROM login_audit_load
    JOIN (SELECT DISTINCT event_id, received_at FROM raw_logs) USING (event_id)
    WHERE message_type = 'failed login'
        AND remote_ip IS NOT NULL
        AND abs(epoch_us(received_at) - epoch_us(send_timestamp)) <= 7_200_000_000
)
GROUP BY ALL
HAVING n_failures >= 5
