-- uses: rule_alerts
SELECT
    a.event_id, a.rule_name, a.host,
    count(e.event_id) AS n_events,
    count(e.event) AS n_alerts,
    count(*) FILTER (e.kind LIKE '%failure' OR e.kind = 'ssh_invalid_user') AS n_failures,
    count(*) FILTER (e.kind = 'ssh_command') AS n_commands
FROM rule_alerts a
LEFT JOIN (SELECT DISTINCT event_id, host, received_at, kind, event FROM events_classified) e
    ON lower(e.host) = a.host
    AND e.event_id <> a.event_id
    AND epoch_us(e.received_at)
        BETWEEN epoch_us(a.received_at) - 300_000_000 AND epoch_us(a.received_at) + 300_000_000
GROUP BY a.event_id, a.rule_name, a.host
