-- uses: monitoring_probe_stream
SELECT
    host,
    received_at AS last_seen,
    lead(received_at) OVER (PARTITION BY host ORDER BY received_at) AS resumed_at,
    epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM raw_logs))) - epoch_us(received_at)
    AS silence_us
FROM (
    SELECT DISTINCT lower(headers['host']) AS host, received_at
    FROM raw_logs
    WHERE event_id IN (SELECT event_id FROM monitoring_probe_stream WHERE status = 'Found alert')
)
WHERE host IS NOT NULL
QUALIFY silence_us > 21_600_000_000
