-- uses: stored_logins, host_registrations
SELECT
    (3 - bit_count(grouping(day, site, host)))::INT AS depth, day, site, host,
    count(*) FILTER (entered) AS n_starts,
    count(*) FILTER (NOT entered) AS n_failures,
    count(DISTINCT local_user) FILTER (entered) AS n_users,
    n_failures / count(*) AS failure_share
FROM (
    SELECT
        (send_timestamp AT TIME ZONE 'UTC')::DATE AS day, site, lower(host) AS host, local_user,
        message_type = 'session start' AS entered
    FROM stored_logins LEFT JOIN host_registrations ON name = lower(host)
    WHERE message_type IN ('session start', 'failed login')
)
GROUP BY ROLLUP (day, site, host)
HAVING count(*) > 0
