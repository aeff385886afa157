-- uses: events_parsed
SELECT event_id, kind, usr, nullif(if(
    kind = 'ts_login',
    regexp_extract(body, 'Logon ID:\(0x0,([^)]+)\)', 1),
    regexp_extract(body, 'New Logon:[^\n\r\x{85}\x{2028}\x{2029}]*?Logon ID:(0x[0-9A-Fa-f]+)', 1)
), '') AS logon_id
FROM events_parsed
WHERE kind IN ('dc_login', 'dc_ws_login', 'ts_login')
