-- uses: events_classified
SELECT event_id, kind, event, concat(
    'Filtered: header:{',
    array_to_string(list_transform(
        list_sort(entries), lambda entry: entry.key || '=' || coalesce(entry.value, 'null')
    ), ', '),
    '} body:',
    body
) AS line
FROM (
    SELECT *, map_entries(
        if(event IS NULL, headers, map_concat(coalesce(headers, MAP {}), MAP {'event': event}))
    ) AS entries
    FROM events_classified
    WHERE kind IS NOT NULL OR event IS NOT NULL
)
WHERE list_contains(list_transform(entries, lambda entry: entry.value), 'Monitoring')
