-- uses: host_registrations
WITH arrivals AS (
    SELECT
        *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY name ORDER BY received_at) AS gap
    FROM (
        SELECT DISTINCT event_id, lower(headers['host']) AS name, received_at, sender_ip
        FROM raw_logs
    )
    WHERE name IS NOT NULL
)
SELECT
    coalesce(a.name, r.name) AS host,
    CASE WHEN a.name IS NULL THEN 'silent' WHEN r.name IS NULL THEN 'unlisted' ELSE 'logging' END
    AS status,
    site,
    count(event_id) AS n_events,
    max(received_at) AS last_received_at,
    max(gap) AS longest_gap_us,
    count(*) FILTER (sender_ip <> host_ip) AS n_foreign
FROM arrivals a FULL JOIN host_registrations r ON a.name = r.name
GROUP BY ALL
