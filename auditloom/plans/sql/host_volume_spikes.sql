WITH hourly AS (
    SELECT
        lower(headers['host']) AS host,
        epoch_us(received_at) // 3_600_000_000 AS hour,
        count(DISTINCT event_id) AS n
    FROM raw_logs
    WHERE headers['host'] IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.host, to_timestamp(now.hour * 3600) AS hour_start, now.n AS n_events,
    coalesce(sum(past.n), 0) / 24 AS baseline
FROM hourly now
LEFT JOIN hourly past ON past.host = now.host AND past.hour BETWEEN now.hour - 24 AND now.hour - 1
WHERE (now.hour - 24) * 3_600_000_000 >= (SELECT epoch_us(min(received_at)) FROM raw_logs)
GROUP BY now.host, now.hour, now.n
HAVING now.n >= 10 AND 24 * now.n > 5 * coalesce(sum(past.n), 0)
