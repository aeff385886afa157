-- uses: events_routed
-- Routed rows with their kind and fields.
WITH branched AS (
    SELECT *, CASE
        WHEN NOT valid THEN NULL
        WHEN route = 'command' THEN 'ssh_command'
        WHEN route = 'ssh' THEN CASE
            WHEN body LIKE '%Accepted%' THEN 'ssh_login'
            WHEN body LIKE '%session closed%' THEN 'ssh_logout'
            WHEN body LIKE '%Failed password%'
                THEN if(body LIKE '%invalid user%', 'ssh_invalid_user', 'ssh_failure')
        END
        WHEN route = 'windows' THEN CASE
            WHEN body LIKE '%An account was successfully logged on%' AND NOT no_addr
                THEN if(blank, 'dc_login', 'dc_ws_login')
            WHEN body LIKE '%An account failed to log on%' AND NOT no_addr AND NOT test_account
                THEN if(blank, 'dc_failure', 'dc_ws_failure')
            WHEN regexp_matches(body, 'Successful (Network )?Logon') AND NOT no_addr THEN 'ts_login'
            WHEN body LIKE '%User Logoff%' THEN 'ts_logoff'
            WHEN body LIKE '%Logon Failure%' THEN 'ts_failure'
        END
    END AS branch
    FROM (
        SELECT *, body LIKE '%Network Information: Workstation Name: %' AS blank FROM events_routed
    )
), captured AS (
    SELECT *, CASE branch
        WHEN 'ssh_login'
            THEN regexp_extract(body, 'Accepted \S+ for (\S+)(?: from (\S+))?', ['one', 'two'])
        WHEN 'ssh_logout'
            THEN regexp_extract(body, 'session closed for user (\S+)()', ['one', 'two'])
        WHEN 'ssh_invalid_user' THEN regexp_extract(
            body, 'Failed \S+ for invalid user (\S*)(?: from (\S+))?', ['one', 'two']
        )
        WHEN 'ssh_failure'
            THEN regexp_extract(body, 'Failed \S+ for (\S+)(?: from (\S+))?', ['one', 'two'])
        WHEN 'ssh_command' THEN regexp_extract(
            body,
            'User (\S+) attempting to execute command ([^\n\r\x{85}\x{2028}\x{2029}]*)'
            || ' on command line$',
            ['one', 'two']
        )
    END AS ssh, CASE
        WHEN branch LIKE 'ssh%' THEN ssh['one']
        WHEN branch LIKE 'dc%login' THEN regexp_extract(
            body, 'New Logon[^\n\r\x{85}\x{2028}\x{2029}]*?Account Name:([A-Za-z0-9][^\s$]+)', 1
        )
        WHEN branch LIKE 'dc%failure' THEN regexp_extract(
            body,
            'Account For Which Logon Failed:[^\n\r\x{85}\x{2028}\x{2029}]*?Account Name:(\S+)',
            1
        )
        WHEN branch = 'ts_login'
            THEN regexp_extract(body, 'Successful\s+\S*\s*Logon:\s*User Name:(\S+)', 1)
        WHEN branch LIKE 'ts%' THEN regexp_extract(body, 'User Name:([^\s$]+)', 1)
    END AS found_user, CASE
        WHEN route = 'ssh' THEN nullif(ssh['two'], '')
        WHEN branch LIKE 'dc%'
            THEN regexp_extract(body, 'Source Network Address:[^\s\d]?(\d+(?:\.\d+){3})', 1)
        WHEN branch = 'ts_login' THEN regexp_extract(body, 'Source Network Address:(\S+)', 1)
    END AS found_ip, CASE
        WHEN branch LIKE 'dc_ws%'
            THEN regexp_extract(body, 'Network Information: Workstation Name:(\S+)', 1)
        WHEN branch = 'ts_login' THEN regexp_extract(body, 'Workstation Name:(\S+)', 1)
    END AS found_workstation,
    CASE WHEN branch = 'ssh_command' THEN ssh['two'] END AS found_command
    FROM branched
), judged AS (
    SELECT *, if(
        branch = 'ssh_invalid_user',
        regexp_matches(body, 'Failed \S+ for invalid user '),
        NOT list_contains([found_user, found_ip, found_workstation, found_command], '')
    ) AS complete
    FROM captured
)
SELECT
    event_id, headers, body, received_at, host, syslogtag, programname, valid, route,
    send_timestamp,
    if(complete, branch, NULL) AS kind,
    if(complete, nullif(found_user, ''), NULL) AS usr,
    if(complete, found_ip, NULL) AS ip,
    if(complete, found_workstation, NULL) AS workstation,
    if(complete, found_command, NULL) AS command
FROM judged
