-- uses: rule_alerts
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY rule_name, host ORDER BY received_at, event_id) AS place,
        count(*) OVER (
            PARTITION BY rule_name, host ORDER BY epoch_us(received_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 899_999_999 FOLLOWING
        ) AS last_in_pause
    FROM rule_alerts
), sent AS (
    SELECT * FROM placed WHERE place = 1
    UNION ALL
    SELECT p.*
    FROM sent s JOIN placed p
        ON p.rule_name = s.rule_name AND p.host IS NOT DISTINCT FROM s.host
        AND p.place = s.last_in_pause + 1
)
SELECT event_id, rule_name, host, received_at, last_in_pause - place AS n_held FROM sent
