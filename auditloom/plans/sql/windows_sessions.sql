-- uses: windows_logon_ids
WITH logins AS (
    SELECT DISTINCT
        event_id, lower(host) AS host, lower(e.usr) AS local_user, lower(logon_id) AS logon_id,
        send_timestamp AS started_at
    FROM (SELECT DISTINCT * FROM windows_logon_ids) JOIN events_parsed e USING (event_id)
    WHERE logon_id IS NOT NULL AND host IS NOT NULL AND send_timestamp IS NOT NULL
), logoffs AS (
    SELECT
        event_id AS end_event_id, send_timestamp AS ended_at, lower(host) AS host,
        lower(regexp_extract(body, 'Logon ID:\(0x0,([^)]+)\)', 1)) AS logon_id
    FROM events_parsed
    WHERE kind = 'ts_logoff'
)
SELECT DISTINCT ON (event_id) i.*, end_event_id, ended_at
FROM logins i
LEFT JOIN logoffs o ON o.host = i.host AND o.logon_id = i.logon_id AND ended_at >= started_at
ORDER BY ended_at, end_event_id
