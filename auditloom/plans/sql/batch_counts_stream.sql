SELECT
    received_at - to_microseconds(epoch_us(received_at) % 400000) AS batch_start,
    count(*) AS n_events
FROM raw_logs
GROUP BY ALL
