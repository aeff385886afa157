-- uses: events_decoded
SELECT
    event_id,
    if(tag <> '', regexp_replace(tag, '\[[0-9]+\]$', ''), programname) AS programname,
    if(tag <> '', tag, syslogtag) AS syslogtag,
    coalesce(tag <> '', false) AS inferred
FROM (
    SELECT *, if(map_contains(headers, 'programname'), '', regexp_extract(body, '(\S+):', 1)) AS tag
    FROM events_decoded
)
