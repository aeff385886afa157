-- uses: alert_stream
SELECT
    received_at - to_microseconds(epoch_us(received_at) % 400000) AS batch_start,
    count(*) AS n_alerts,
    list(event_id ORDER BY received_at, event_id)[:10] AS shown_ids,
    concat_ws(
        chr(10),
        strftime(batch_start AT TIME ZONE 'UTC', '--- %Y-%m-%d %H:%M:%S.%g UTC ---'),
        array_to_string(list(line ORDER BY received_at, event_id)[:10], chr(10)),
        if(count(*) > 10, '...', NULL)
    ) AS screen
FROM alert_stream JOIN (SELECT DISTINCT event_id, received_at FROM raw_logs) USING (event_id)
GROUP BY batch_start
