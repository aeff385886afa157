-- uses: stored_failures
WITH spaced AS (
    SELECT *, sent_us - lag(sent_us) OVER (PARTITION BY remote_ip, host ORDER BY sent_us) AS gap
    FROM stored_failures
    WHERE remote_ip || host IS NOT NULL AND sent_us IS NOT NULL
), numbered AS (
    SELECT
        *, count(*) FILTER (gap > 300_000_000) OVER (PARTITION BY remote_ip, host ORDER BY sent_us)
        AS burst
    FROM spaced
)
SELECT
    remote_ip, host, min(send_timestamp) AS started_at, max(send_timestamp) AS ended_at,
    count(*) AS n_failures, count(DISTINCT local_user) AS n_users
FROM numbered
GROUP BY remote_ip, host, burst
HAVING n_failures >= 10
