-- uses: events_parsed
SELECT
    (received_at AT TIME ZONE 'UTC')::DATE AS day,
    programname,
    count(*) AS n_events,
    count(*) FILTER (NOT valid) AS n_invalid,
    count(*) FILTER (valid AND route IS NULL) AS n_unrouted,
    count(*) FILTER (valid AND route IS NOT NULL AND kind IS NULL) AS n_unparsed,
    count(kind) AS n_parsed,
    count(kind) FILTER (send_timestamp IS NULL) AS n_undated
FROM (SELECT DISTINCT ON (event_id) * FROM events_parsed)
GROUP BY ALL
