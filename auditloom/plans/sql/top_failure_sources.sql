-- uses: stored_failures
SELECT
    day,
    (row_number() OVER (PARTITION BY day ORDER BY n_failures DESC, remote_ip))::INT AS place,
    remote_ip, n_failures, n_hosts,
    n_failures / sum(n_failures) OVER (PARTITION BY day) AS day_share,
    EXISTS (
        FROM watch_rules WHERE list_contains(sensors, 'csl') AND list_contains(ips, remote_ip)
    ) AS listed
FROM (
    SELECT
        (send_timestamp AT TIME ZONE 'UTC')::DATE AS day, remote_ip,
        count(*) AS n_failures, count(DISTINCT host) AS n_hosts
    FROM stored_failures
    WHERE remote_ip IS NOT NULL AND send_timestamp IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
