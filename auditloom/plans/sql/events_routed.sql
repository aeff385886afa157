-- uses: events_decoded
-- Decoded rows with their validity, route, noise flags and time of sending.
SELECT *, len(missing_headers) = 0 AS valid
FROM (
    SELECT
        *,
        list_filter(
            ['host', 'timestamp', 'syslogtag'],
            lambda name: NOT coalesce(map_contains(headers, name), false)
        ) AS missing_headers,
        CASE
            WHEN list_contains(map_values(headers), 'NT') THEN 'windows'
            WHEN list_contains(map_values(headers), 'sshd')
                THEN if(contains(body, 'attempting to execute command'), 'command', 'ssh')
        END AS route,
        coalesce(regexp_matches(body, 'Source Network Address: ?-'), false) AS no_addr,
        coalesce(contains(body, 'sambatestCS'), false) AS test_account,
        CASE WHEN regexp_full_match(
            headers['timestamp'],
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
            || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
        ) THEN try_cast(regexp_replace(headers['timestamp'], '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
        END AS send_timestamp
    FROM events_decoded
)
