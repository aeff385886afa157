-- uses: events_parsed
SELECT DISTINCT
    event_id, host, kind AS read_as, usr AS claimed_user,
    regexp_extract_all(body, 'from (\S+) port [0-9]+', 1)[-1] AS source_ip
FROM events_parsed
WHERE valid AND route IN ('ssh', 'command') AND regexp_matches(
    body,
    '(?s)Failed password for invalid user.*(Accepted|session closed|attempting to execute command)'
)
