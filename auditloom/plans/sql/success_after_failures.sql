-- uses: stored_failures, stored_starts
SELECT
    s.event_id, host, local_user, remote_ip, s.send_timestamp,
    count(*) AS n_failures, min(f.send_timestamp) AS first_failure_at
FROM stored_starts s JOIN stored_failures f USING (host, local_user, remote_ip)
WHERE s.sent_us - f.sent_us BETWEEN 1 AND 1_800_000_000
GROUP BY ALL
HAVING n_failures >= 5
