SELECT
    audit_table,
    if(send_timestamp < TIMESTAMPTZ '2024-05-01 00:00:00Z', 'archive', 'live') AS tier,
    (send_timestamp AT TIME ZONE 'UTC')::DATE AS day,
    count(DISTINCT event_id) AS n_rows,
    count(*) - count(DISTINCT event_id) AS n_removed,
    min(event_id) AS min_event_id,
    max(event_id) AS max_event_id
FROM (
    SELECT 'login' AS audit_table, event_id, send_timestamp FROM login_history
    UNION ALL
    SELECT 'command', event_id, send_timestamp FROM command_history
)
GROUP BY ALL
