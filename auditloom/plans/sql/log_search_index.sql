-- uses: events_decoded
WITH runs AS (
    SELECT event_id, received_at, unnest(regexp_extract_all(body, '([\w.-]|[^\x00-\x7F])+')) AS run
    FROM events_decoded
), postings AS (
    SELECT DISTINCT event_id, received_at, translate(
        trim(run, '.'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS word
    FROM runs
)
SELECT
    word, count(*) AS n_events, min(received_at) AS first_seen, max(received_at) AS last_seen,
    arg_max(event_id, (received_at, event_id)) AS last_event_id
FROM postings
WHERE word <> ''
GROUP BY word
