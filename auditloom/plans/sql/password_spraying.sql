-- uses: stored_failures, stored_starts
WITH tried AS (
    SELECT
        remote_ip, (send_timestamp AT TIME ZONE 'UTC')::DATE AS day, local_user,
        count(*) AS n, min(sent_us) AS first_us
    FROM stored_failures
    WHERE existing_user = 'Y' AND remote_ip || local_user IS NOT NULL AND sent_us IS NOT NULL
    GROUP BY ALL
)
SELECT remote_ip, day, count(*) AS n_users, sum(n)::BIGINT AS n_failures, count(*) FILTER (EXISTS (
    FROM stored_starts s
    WHERE s.remote_ip = tried.remote_ip AND s.local_user = tried.local_user
        AND s.sent_us - first_us BETWEEN 1 AND 86_400_000_000
)) AS n_entered
FROM tried
GROUP BY remote_ip, day
HAVING n_users >= 10 AND n_failures <= 3 * n_users
