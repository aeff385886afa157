-- uses: events_routed
SELECT
    event_id,
    first(event_id) OVER message AS original_id,
    epoch_us(received_at) - epoch_us(first(received_at) OVER message) AS delay_us
FROM (SELECT DISTINCT ON (event_id) * FROM events_routed WHERE valid)
WINDOW message AS (
    PARTITION BY body_bytes, list_sort(map_entries(headers)) ORDER BY received_at, event_id
)
QUALIFY event_id <> original_id
