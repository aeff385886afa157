-- uses: events_routed
SELECT
    if(valid, 'archive', 'quarantine') AS area,
    (coalesce(send_timestamp, received_at) AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS n_events,
    coalesce(sum(octet_length(body_bytes)), 0)::BIGINT AS body_bytes,
    min(event_id) AS min_event_id,
    max(event_id) AS max_event_id
FROM (SELECT DISTINCT ON (event_id) * FROM events_routed)
GROUP BY ALL
