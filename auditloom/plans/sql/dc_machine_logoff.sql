-- uses: events_parsed
SELECT *
FROM (
    SELECT
        event_id, host,
        regexp_extract(body, 'User Logoff:\s*User Name:([-.A-Za-z0-9]+)\$', 1) AS usr
    FROM events_parsed
    WHERE kind = 'ts_logoff'
)
WHERE usr <> ''
