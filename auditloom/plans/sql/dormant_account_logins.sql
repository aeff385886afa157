-- uses: stored_starts
SELECT
    event_id, local_user, host, remote_ip, send_timestamp,
    lag(send_timestamp) OVER (PARTITION BY local_user ORDER BY sent_us, event_id) AS previous_login,
    ((sent_us - epoch_us(previous_login)) // 86_400_000_000)::INT AS idle_days
FROM stored_starts
WHERE local_user IS NOT NULL AND sent_us IS NOT NULL
QUALIFY idle_days >= 30
