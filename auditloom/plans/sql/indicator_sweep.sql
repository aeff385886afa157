-- uses: events_decoded
WITH texts AS MATERIALIZED (
    SELECT DISTINCT
        event_id, lower(host) AS host, received_at,
        translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM events_decoded
), reports AS MATERIALIZED (
    SELECT
        *,
        translate(trim(term, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS name
    FROM threat_indicators
), mentions AS MATERIALIZED (
    SELECT * FROM texts JOIN reports ON name <> '' AND contains(folded, name)
)
SELECT
    indicator_id, rule_field, count(*) AS n_events, count(DISTINCT host) AS n_hosts,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM mentions
WHERE coalesce(received_at >= valid_from, true)
    AND coalesce(received_at < valid_until, true)
    AND regexp_matches(
        ' ' || folded || '  ', '[^\w-]' || regexp_escape(name) || '([^\w.-]|\.[^\w-])'
    )
GROUP BY ALL
