-- uses: events_routed
WITH delays AS (
    SELECT DISTINCT
        event_id, lower(host) AS host, epoch_us(received_at) - epoch_us(send_timestamp) AS delay
    FROM events_routed
    WHERE host IS NOT NULL AND send_timestamp IS NOT NULL
), medians AS (
    SELECT host, list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay_us
    FROM delays
    GROUP BY host
)
SELECT
    host,
    count(*) AS n_events,
    median_delay_us,
    count(*) FILTER (delay - median_delay_us > 600_000_000) AS n_late,
    abs(median_delay_us) > 60_000_000 AS skewed
FROM delays JOIN medians USING (host)
GROUP BY host, median_delay_us
