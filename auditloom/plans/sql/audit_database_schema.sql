-- uses: login_audit_merge, command_audit_load
WITH commands AS (
    FROM command_audit_load
    UNION
    FROM command_history ANTI JOIN command_audit_load USING (event_id)
), cells AS (
    SELECT 'LOGIN_DATA_WIDE' AS audit_table, column_name, event_id, strlen(text) AS bytes
    FROM login_audit_merge UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (message_type, host, syslogtag, local_user, remote_ip, existing_user)
    )
    UNION ALL
    SELECT 'run_commands', column_name, event_id, strlen(text)
    FROM commands UNPIVOT INCLUDE NULLS (text FOR column_name IN (command, host, local_user, syslogtag))
), text_columns AS (
    SELECT 'LOGIN_DATA_WIDE' AS audit_table, unnest(
        ['message_type', 'host', 'syslogtag', 'local_user', 'remote_ip', 'existing_user']
    ) AS column_name
    UNION ALL
    SELECT 'run_commands', unnest(['command', 'host', 'local_user', 'syslogtag'])
)
SELECT
    audit_table, column_name,
    count(event_id) - count(bytes) AS n_null,
    count(*) FILTER (bytes = 0) AS n_empty,
    count(*) FILTER (bytes > 255) AS n_long,
    coalesce(max(bytes), 0) AS max_bytes,
    if(max_bytes > 4000, 'CLOB', 'VARCHAR') AS column_type,
    if(max_bytes > 4000, NULL, least(greatest(2 * max_bytes, 16), 4000))::INT AS width
FROM text_columns LEFT JOIN cells USING (audit_table, column_name)
GROUP BY audit_table, column_name
