-- uses: stored_starts, stored_failures, stored_commands
SELECT
    local_user,
    count(*) AS n_starts,
    (SELECT count(*) FROM stored_failures f WHERE f.local_user = s.local_user) AS n_failures,
    (SELECT count(*) FROM stored_commands c WHERE c.local_user = s.local_user) AS n_commands,
    count(DISTINCT host) AS n_hosts,
    count(DISTINCT remote_ip) AS n_sources,
    first(host ORDER BY n_on_host DESC, host) AS top_host,
    max(send_timestamp) AS last_login,
    coalesce(avg((isodow(utc) > 5 OR hour(utc) < 6 OR hour(utc) >= 20)::INT), 0) AS off_hours_share
FROM (
    SELECT
        *, send_timestamp AT TIME ZONE 'UTC' AS utc,
        count(host) OVER (PARTITION BY local_user, host) AS n_on_host
    FROM stored_starts
) s
WHERE local_user IS NOT NULL
GROUP BY local_user
