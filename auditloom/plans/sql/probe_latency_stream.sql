-- uses: events_routed, match_rules_exact
WITH probes AS (
    SELECT DISTINCT
        event_id, lower(host) AS host, received_at,
        date_trunc('hour', send_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        epoch_us(received_at) - epoch_us(send_timestamp) AS delay
    FROM events_routed JOIN match_rules_exact USING (event_id)
    WHERE contains(rule_name, 'MONITORING-patterns')
)
SELECT
    hour_start, count(*) AS n_probes, count(DISTINCT host) AS n_hosts,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us,
    max(delay) AS max_delay_us, max(received_at) AS last_received_at
FROM probes
GROUP BY hour_start
