-- uses: rule_alerts
WITH spaced AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER subject AS gap
    FROM rule_alerts
    WINDOW subject AS (PARTITION BY rule_name, host ORDER BY received_at)
), numbered AS (
    SELECT
        *, count(*) FILTER (gap > 600_000_000)
        OVER (PARTITION BY rule_name, host ORDER BY received_at) AS incident
    FROM spaced
)
SELECT
    rule_name, host, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS n_alerts, min(event_id) AS min_event_id
FROM numbered
GROUP BY rule_name, host, incident
