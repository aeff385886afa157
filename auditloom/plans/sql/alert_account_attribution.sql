-- uses: events_classified, login_audit_merge
WITH runs AS (
    SELECT event_id, event, received_at, unnest(regexp_extract_all(body, '[0-9.]+')) AS run
    FROM events_classified
    WHERE event IS NOT NULL
), mentions AS (
    SELECT DISTINCT event_id, rtrim(run, '.') AS address, event AS rule_name, received_at
    FROM runs
    WHERE regexp_full_match(run, '\d{1,3}(\.\d{1,3}){3}\.*')
), starts AS (
    SELECT login.*, workstation, (login.send_timestamp, event_id) AS turn
    FROM login_audit_merge login
    LEFT JOIN (SELECT DISTINCT event_id, workstation FROM events_classified) USING (event_id)
    WHERE message_type = 'session start' AND local_user IS NOT NULL
)
SELECT
    m.event_id, address, rule_name,
    arg_max(s.event_id, turn) AS login_event_id,
    arg_max(local_user, turn) AS local_user,
    arg_max(workstation, turn) AS workstation,
    count(DISTINCT local_user) AS n_users
FROM mentions m LEFT JOIN starts s
    ON remote_ip = address
    AND epoch_us(received_at) - epoch_us(send_timestamp) BETWEEN 0 AND 86_400_000_000
GROUP BY m.event_id, address, rule_name
