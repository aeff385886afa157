-- uses: events_decoded
SELECT
    received_at - to_microseconds(epoch_us(received_at) % 400000) AS batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY received_at, event_id))::INT AS place,
    event_id,
    body,
    count(*) OVER (PARTITION BY batch_start) > 10 AS has_more
FROM events_decoded
QUALIFY place <= 10
